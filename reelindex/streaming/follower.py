"""Keep the index up to date by polling the catalogue tables when no change feed is available."""

import re
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.operators.ordering import union_all
from reelindex.retry import Backoff
from reelindex.schemas import ENTITIES
from reelindex.sinks.keyed_table import KeyedTable
from reelindex.sources.catalogue import Catalogue
from reelindex.sources.cursors import (
    EDIT_SCHEMA,
    Cursors,
    cursors_from_marks,
    cursors_after_edits,
    cursors_to_table,
    max_cursors,
)
from reelindex.sources.database import Database
from reelindex.sources.edit_stream import read_edit_stream
from reelindex.sources.marks import Marks
from reelindex.streaming.indexing import LiveIndex
from reelindex.streaming.job import TRIGGER_INTERVAL
from reelindex.sync import Publisher, repeat

_IMMEDIATE_TRIGGER_INTERVAL = timedelta(milliseconds=50)
# Matches the errors that Spark and Python readers raise for missing or unreachable files.
_UNREADABLE_FILE_PATTERN = re.compile(
    r"PATH_NOT_FOUND|FAILED_READ_FILE\.FILE_NOT_EXIST|FileNotFoundError|OSError"
)


class CatalogueFollower(LiveIndex):
    """Detects edits in a folder of tables or a live database and rebuilds the affected films.

    If the source supports key lookups (a database or keyed files), only those films' rows are fetched. Each table's
    cursor is committed to ``cursors`` after the documents are written, so no progress is held in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: str | Database,
        publish: Publisher | None = None,
        backoff: Backoff = Backoff(),
    ):
        self._source_dir = None if isinstance(source, Database) else source
        catalogue_source = (
            partial(Catalogue.from_parquet, spark, source)
            if self._source_dir
            else source
        )
        super().__init__(spark, path, catalogue_source, publish, backoff)
        self._cursors = KeyedTable(spark, f"{path}/cursors", EDIT_SCHEMA, ["entity"])

    def cursors(self) -> Cursors:
        return cursors_after_edits(self._cursors.read())

    def start_from(self, marks: Marks) -> None:
        """Initialize the cursors from ``marks`` if none are stored. Without cursors, all rows count as edited."""
        if not self._cursors.exists():
            self._cursors.replace(
                cursors_to_table(self.spark, cursors_from_marks(marks))
            )

    def follow(self, interval: timedelta | None = TRIGGER_INTERVAL) -> None:
        """Process new edits every ``interval`` indefinitely, or once if None. Retries if the source is unreachable."""
        if self._source_dir:
            self.backoff.run(partial(self._stream, interval))
        else:
            repeat(
                lambda: self.source.with_catalogue(lambda _: self._poll()),
                None if interval else 1,
                interval,
            )

    def prepare(self, edits_df: DataFrame) -> DataFrame:
        return edits_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df.select("entity", "id"), batch_id)
        self._advance(cursors_after_edits(batch_df))

    def _stream(self, interval: timedelta | None) -> None:
        try:
            # Avoid the availableNow trigger: with this source type, it would stop after replaying a batch.
            query = self.start(
                read_edit_stream(self.spark, self._source_dir, self.cursors()),
                every=interval or _IMMEDIATE_TRIGGER_INTERVAL,
            )
            if interval:
                query.awaitTermination()
            else:
                query.processAllAvailable()
                query.stop()
        except StreamingQueryException as error:
            if _UNREADABLE_FILE_PATTERN.search(str(error)):
                raise ConnectionError(
                    f"a file in {self._source_dir} is out of reach"
                ) from error
            raise

    def _poll(self) -> None:
        """Process one batch of edits from the database, for which Spark has no streaming source.

        Partitioned reads don't share a snapshot, so a separate read pins the end cursors before the edits are fetched.
        """
        start_cursors = self.cursors()

        def read_edits(entity: str) -> DataFrame:
            recent_df = self.source.edited_from(
                entity, start_cursors[entity].instant
            ).filter(start_cursors[entity].precedes_row())
            return recent_df.select(F.lit(entity).alias("entity"), "id", "updated_at")

        end_cursors = max_cursors(
            start_cursors, cursors_after_edits(union_all(map(read_edits, ENTITIES)))
        )
        if end_cursors != start_cursors:
            batch_df = union_all(
                read_edits(entity).filter(~end_cursors[entity].precedes_row())
                for entity in ENTITIES
            )
            self.rebuild(batch_df.select("entity", "id"))
            self._advance(end_cursors)

    def _advance(self, cursors: Cursors) -> None:
        self._cursors.replace(
            cursors_to_table(self.spark, max_cursors(self.cursors(), cursors))
        )

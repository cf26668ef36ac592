"""Incremental maintenance of the filter index for a service that writes small batches of documents.

An edit changes a document's Z-order position, which would renumber all later documents and change every bitmap.
Batches are therefore only recorded in the index's ``edits`` table, and the sorted tables are rebuilt once the edits
exceed a threshold. Most rebuilt documents, such as those affected by a person's name change, keep the same title,
rating and genres, and so produce no edit.

Each batch is a single atomic write, so queries never see a partial batch and a failed batch is safe to retry.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.folders import Folder, Pointer
from reelindex.runtime import cached
from reelindex.sinks.filter_index import (
    FILTERED,
    ROW_GROUP_BYTES,
    FilterIndex,
    edits_table,
)
from reelindex.sinks.keyed_table import RETENTION_SECONDS

# Every filter query scans all edits, so rebuild the index once they exceed this fraction of the documents.
MAX_EDITED_SHARE = 0.05


class LiveFilters:
    """Keeps the ``FilterIndex`` at ``path`` up to date. Only one writer at a time is supported.

    Call ``catch_up`` on service startup, then ``update`` for each batch the service writes. Sorted tables written by
    this instance are deleted a day after it supersedes them; tables from previous writers are not cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_edited_fraction: float = MAX_EDITED_SHARE,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ):
        self.spark = spark
        self.max_edited_share = max_edited_fraction
        self.row_group_bytes = row_group_bytes
        self._folder = Folder(spark, path)
        self._own_tables_last_used: dict[str, float] = {}

    def read(self) -> FilterIndex:
        return FilterIndex.read(self.spark, self._folder.path)

    def catch_up(self, documents: DataFrame) -> None:
        """Fully sync the index to ``documents``, picking up any missed writes and deletes."""
        if Pointer(self.spark, self._folder.path).read():
            self._record(self.read(), documents)
        else:
            self._sort(documents, superseded=None)

    def update(self, documents: DataFrame) -> None:
        """Idempotently upsert ``documents``, which must have unique ids."""
        with cached(documents.select(*FILTERED.names)) as batch:
            self._record(self.read().only(batch), batch)

    def _record(self, index: FilterIndex, documents: DataFrame) -> None:
        """Write the diff from ``index`` to ``documents`` as edits, and rebuild if the edit threshold is exceeded."""
        with cached(_diff_documents(index, documents)) as edits:
            if edits.isEmpty():
                return
            edits_table(self.spark, f"{self._folder.path}/{index.name}").merge(edits)
        full_index = self.read()
        if (
            full_index.edits.count()
            > self.max_edited_share * full_index.documents.count()
        ):
            self._sort(full_index.current(), superseded=full_index.name)

    def _sort(self, documents: DataFrame, superseded: str | None) -> None:
        new_index = FilterIndex.write(
            documents, self._folder.path, self.row_group_bytes
        )
        now = time.monotonic()
        for name, last_used in list(self._own_tables_last_used.items()):
            if name == superseded:
                self._own_tables_last_used[name] = now
            elif now - last_used > RETENTION_SECONDS:
                self._folder.remove(name)
                del self._own_tables_last_used[name]
        self._own_tables_last_used[new_index.name] = now


def _diff_documents(index: FilterIndex, documents: DataFrame) -> DataFrame:
    fields = F.struct(*FILTERED.names).dropFields("id")
    old = index.current().select("id", fields.alias("old"))
    new = documents.select("id", fields.alias("new"))
    changed = old.join(new, "id", "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    indexed_genres = index.documents.select("id", F.col("genres").alias("old_genres"))
    return changed.select("id", "new.*", F.isnull("new").alias("is_removed")).join(
        indexed_genres, "id", "left"
    )

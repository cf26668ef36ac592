"""Jobs that sync an index with the catalogue.

They operate on ``index`` and ``state`` in the output directory, initialized from the source's
``movie_index`` and ``sync_marks``. Rerunning with the same directory resumes from the stored state.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions.columns import finite_or_null
from reelindex.operators import drift
from reelindex.operators.documents import build_documents
from reelindex.operators.rebuild import build_documents_for_ids
from reelindex.retry import Backoff
from reelindex.runtime import cached, resolve_job_dir, run_concurrently
from reelindex.schemas import DOCUMENT_SCHEMA, ENTITIES, INT, build_schema
from reelindex.sinks.bulk_endpoint import OverloadedTransport, ResendingLoader
from reelindex.sinks.keyed_table import DELETED, RUN, KeyedTable, document_table
from reelindex.sinks.tables import BatchLog, write_table
from reelindex.sources.catalogue import Catalogue
from reelindex.sources.marks import read_marks
from reelindex.sources.tables import read_table
from reelindex.sync import PAUSE, IndexSync, first_marks, repeat

DRILL_CUTOFF = datetime(2021, 7, 13, tzinfo=UTC)


def get_or_copy_index(spark: SparkSession, source_dir: str, out: str) -> KeyedTable:
    """Return the index in the job directory, copying it from ``movie_index`` if it does not exist."""
    index = document_table(spark, f"{out}/index")
    if not index.exists():
        index.replace(read_table(spark, source_dir, "movie_index"))
    return index


def _init_sync_from_source(spark: SparkSession, source_dir: str, out: str) -> IndexSync:
    sync = IndexSync(spark, f"{out}/index", f"{out}/state")
    if not sync.is_deployed():
        watermarks, _ = run_concurrently(
            spark,
            lambda: read_marks(spark, source_dir),
            lambda: get_or_copy_index(spark, source_dir, out),
        )
        sync.deploy(watermarks)
    return sync


def first_sync(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Bootstrap an empty index and initial watermarks if needed, then run a cycle. Older films are not backfilled."""
    sync = IndexSync(
        spark, resolve_job_dir(spark, index_dir), resolve_job_dir(spark, state_dir)
    )
    if not sync.is_deployed():
        sync.deploy(first_marks())
    sync.run_cycle(Catalogue.from_parquet(spark, source_dir))
    return sync.index.read()


def sync_cycle(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    entities: Sequence[str] = ENTITIES,
    cycles: int | None = 1,
    pause: timedelta = PAUSE,
) -> DataFrame:
    """Incrementally sync person, genre and film changes, and return the index. ``cycles=None`` runs indefinitely."""
    sync = _init_sync_from_source(spark, source_dir, resolve_job_dir(spark, output_dir))
    repeat(
        lambda: sync.run_cycle(Catalogue.from_parquet(spark, source_dir), entities),
        cycles,
        pause,
    )
    return sync.index.read()


def sync_by_film(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the films modified since the film watermark, and advance only that watermark."""
    return sync_cycle(spark, source_dir, output_dir, ["film_work"])


def sync_by_person(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the films linked to persons modified since the person watermark, and advance only that watermark."""
    return sync_cycle(spark, source_dir, output_dir, ["person"])


def sync_by_genre(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the films linked to genres modified since the genre watermark, and advance only that watermark."""
    return sync_cycle(spark, source_dir, output_dir, ["genre"])


class _SimulatedCrash(Exception):
    """Raised to abort a cycle after its documents are written but before its watermarks are committed."""


def _simulate_crash(documents: DataFrame) -> None:
    raise _SimulatedCrash


def sync_restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DRILL_CUTOFF,
) -> DataFrame:
    """Simulate crash recovery: sync up to ``cutoff``, abort run 2 before it commits watermarks, then complete run 3.

    ``last_run`` is the run that last wrote each document, or 0 if none did. Run 3 replays all of run 2's work.
    """
    out = resolve_job_dir(spark, output_dir)
    catalogue = Catalogue.from_parquet(spark, source_dir)
    initial_sync = _init_sync_from_source(spark, source_dir, out)
    run_offset = initial_sync.index.last_run
    initial_sync.run_cycle(catalogue, until=cutoff, run=run_offset + 1)
    with suppress(_SimulatedCrash):
        IndexSync(spark, f"{out}/index", f"{out}/state", _simulate_crash).run_cycle(
            catalogue, run=run_offset + 2
        )
    restarted_sync = IndexSync(spark, f"{out}/index", f"{out}/state")
    restarted_sync.run_cycle(catalogue, run=run_offset + 3)
    last_run = F.greatest(F.col(RUN) - run_offset, F.lit(0)).cast("int")
    return (
        restarted_sync.index.read(with_run=True)
        .withColumn("last_run", last_run)
        .drop(RUN)
    )


def sync_to_endpoint(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run three cycles against a mock endpoint that is unavailable in the first and throttles in the other two.

    Start from an empty index and return the documents sent by each completed cycle, with their final ``status`` and
    attempt count (``sends``). The command ``reelindex sync --endpoint`` runs the same service against a real endpoint.
    """
    out = resolve_job_dir(spark, output_dir)
    cycle_counter = count(1)
    sent_log = BatchLog(
        spark,
        f"{out}/sent",
        build_schema(build_schema(cycle=INT), DOCUMENT_SCHEMA, status=INT, sends=INT),
    )

    def publish(cycle: int, documents: DataFrame) -> None:
        loader = ResendingLoader(
            OverloadedTransport(down=cycle == 1), Backoff(sleep=lambda seconds: None)
        )
        results = documents.join(
            loader.publish(documents, out).select("id", "status", "sends"), "id"
        )
        sent_log.append(
            results.withColumns(
                {
                    "cycle": F.lit(cycle),
                    "imdb_rating": finite_or_null(F.col("imdb_rating")),
                }
            ),
            cycle,
        )

    def run_cycle() -> None:
        sync = IndexSync(
            spark, f"{out}/index", f"{out}/state", partial(publish, next(cycle_counter))
        )
        if not sync.is_deployed():
            sync.deploy(read_marks(spark, source_dir))
        sync.run_cycle(Catalogue.from_parquet(spark, source_dir))

    repeat(run_cycle, cycles=3, pause=timedelta(0))
    return sent_log.read()


def sync_deletes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orphaned documents, logging them in ``removed``; rebuild documents that reference deleted people or genres."""
    out = resolve_job_dir(spark, output_dir)
    catalogue = Catalogue.from_parquet(spark, source_dir)
    index = get_or_copy_index(spark, source_dir, out)
    stored = index.read()
    orphan_ids = write_table(drift.find_orphan_ids(catalogue, stored), f"{out}/removed")
    with cached(drift.find_ids_with_dangling_refs(catalogue, stored)) as stale_ids:
        rebuilt = build_documents_for_ids(catalogue, stale_ids)
        index.merge(
            rebuilt.unionByName(
                orphan_ids.withColumn(DELETED, F.lit(True)), allowMissingColumns=True
            )
        )
    return (
        index.read(with_run=True)
        .withColumn("rebuilt", F.col(RUN) == index.last_run)
        .drop(RUN)
    )


def patch_person_names(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update person names in stored documents without reading the link tables, and return the patched documents."""
    out = resolve_job_dir(spark, output_dir)
    index = get_or_copy_index(spark, source_dir, out)
    patched = drift.refresh_names(index.read(), read_table(spark, source_dir, "person"))
    patched = write_table(patched, f"{out}/patched")
    index.merge(patched.drop("renamed"))
    return patched


def index_drift_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the stored index with a full rebuild; write missing, orphaned and stale ids to ``repairs``."""
    rebuilt = build_documents(Catalogue.from_parquet(spark, source_dir))
    mismatches = drift.compare_documents(
        read_table(spark, source_dir, "movie_index"), rebuilt
    )
    return write_table(mismatches, f"{resolve_job_dir(spark, output_dir)}/repairs")


def credit_link_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List credits added or removed since a film was indexed; polling misses them as links have no update timestamp."""
    catalogue = Catalogue.from_parquet(spark, source_dir)
    return drift.find_credit_changes(
        catalogue, read_table(spark, source_dir, "movie_index")
    )

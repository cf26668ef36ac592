"""Jobs that report pending sync work based on the stored watermarks, without advancing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.operators import changes, paging
from reelindex.operators.ordering import union_all
from reelindex.runtime import resolve_job_dir, run_concurrently
from reelindex.schemas import ENTITIES
from reelindex.sinks.tables import write_table
from reelindex.sources.catalogue import Catalogue
from reelindex.sources.marks import read_marks
from reelindex.sources.tables import read_table


def _load_pending_changes(
    spark: SparkSession, source_dir: str, *entities: str
) -> tuple[Catalogue, DataFrame]:
    catalogue = Catalogue.from_parquet(spark, source_dir)
    return catalogue, changes.pending_changes(
        catalogue, read_marks(spark, source_dir), entities
    )


def _load_entity_changes(
    spark: SparkSession, source_dir: str, entity: str
) -> DataFrame:
    return _load_pending_changes(spark, source_dir, entity)[1].drop("entity")


def changed_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the films modified since the film watermark."""
    return _load_entity_changes(spark, source_dir, "film_work")


def changed_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the persons modified since the person watermark."""
    return _load_entity_changes(spark, source_dir, "person")


def changed_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the genres modified since the genre watermark."""
    return _load_entity_changes(spark, source_dir, "genre")


def resume_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all films, persons and genres modified since their watermarks, where a restarted sync resumes."""
    return _load_pending_changes(spark, source_dir, *ENTITIES)[1]


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the stored watermark, backlog and next watermark for each tracked table."""
    return changes.summarize_backlog(
        Catalogue.from_parquet(spark, source_dir), read_marks(spark, source_dir)
    )


def films_by_changed_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the films that credit a changed person in any role."""
    return changes.get_affected_films(
        *_load_pending_changes(spark, source_dir, "person")
    )


def films_by_changed_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the films tagged with a changed genre."""
    return changes.get_affected_films(
        *_load_pending_changes(spark, source_dir, "genre")
    )


def distinct_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the films affected by person or genre changes, deduplicated across links."""
    return changes.get_affected_films(
        *_load_pending_changes(spark, source_dir, "person", "genre")
    )


def select_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the full source rows, by id, for the films that the next cycle will rebuild."""
    catalogue, pending_changes = _load_pending_changes(spark, source_dir, *ENTITIES)
    return catalogue.with_keys(
        "film_work", "id", changes.affected_film_ids(catalogue, pending_changes)
    )


def affected_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the films that the next cycle will rebuild, with the reasons for each."""
    return changes.get_rebuild_reasons(
        *_load_pending_changes(spark, source_dir, *ENTITIES)
    )


def skip_already_synced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the first pass to select each affected film, and the rebuilds saved by deduplicating across passes."""
    return changes.assign_first_pass(affected_films(spark, source_dir))


def change_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rebuilds triggered by each changed person or genre, to identify expensive updates."""
    return changes.compute_fanout(
        *_load_pending_changes(spark, source_dir, *ENTITIES),
        read_table(spark, source_dir, "movie_index"),
    )


def oldest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign queue positions to films within the person and genre passes, least recently modified first."""
    return changes.build_pass_queues(
        *_load_pending_changes(spark, source_dir, "person", "genre")
    )


def chunk_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the films that the next cycle will rebuild into deterministic load batches of 100."""
    return changes.assign_load_batches(
        changes.get_affected_films(*_load_pending_changes(spark, source_dir, *ENTITIES))
    )


def change_page(spark: SparkSession, source_dir: str, pages: int = 2) -> DataFrame:
    """Fetch the first pages of changed films and of changed persons, oldest first, with 100 rows per page."""
    watermarks = read_marks(spark, source_dir)

    def paginate_entity(entity: str) -> DataFrame:
        changed = changes.changed_rows(
            read_table(spark, source_dir, entity), watermarks.get(entity)
        )
        return paging.fetch_first_pages(changed, pages).select(
            F.lit(entity).alias("entity"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: paginate_entity("film_work"),
            lambda: paginate_entity("person"),
        )
    )


def paged_drain(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Paginate all films and persons with a timestamp-only cursor; write skipped rows to ``backfill``."""

    def paginate_entity(entity: str) -> DataFrame:
        pages = paging.paginate_by_time_cursor(read_table(spark, source_dir, entity))
        return pages.select(F.lit(entity).alias("entity"), "*")

    job_dir = resolve_job_dir(spark, output_dir)
    all_pages = union_all(
        run_concurrently(
            spark,
            lambda: paginate_entity("film_work"),
            lambda: paginate_entity("person"),
        )
    )
    rows = write_table(all_pages, f"{job_dir}/pages")
    write_table(rows.filter(F.col("page").isNull()).drop("page"), f"{job_dir}/backfill")
    return rows

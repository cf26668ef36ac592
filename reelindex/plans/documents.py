"""Jobs that build full or partial documents from the entire catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.operators import companions, documents
from reelindex.runtime import resolve_job_dir
from reelindex.schemas import NAME_LIST_COLUMNS, PEOPLE_LIST_COLUMNS
from reelindex.sinks.tables import write_table
from reelindex.sources.catalogue import Catalogue
from reelindex.sources.tables import read_table
from reelindex.sync import IndexSync


def film_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full load: write all film documents to ``index``, then the incremental sync watermarks to ``state``."""
    job_dir = resolve_job_dir(spark, output_dir)
    sync = IndexSync(spark, f"{job_dir}/index", f"{job_dir}/state")
    sync.full_load(Catalogue.from_parquet(spark, source_dir))
    return sync.index.read()


def person_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the person index: film counts by role and each person's top 10 films by rating."""
    persons = companions.build_person_documents(
        Catalogue.from_parquet(spark, source_dir)
    )
    return write_table(persons, f"{resolve_job_dir(spark, output_dir)}/persons")


def genre_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the genre index: film count, mean rating, top 10 films and 10 most frequent actors."""
    genres = companions.build_genre_documents(Catalogue.from_parquet(spark, source_dir))
    return write_table(genres, f"{resolve_job_dir(spark, output_dir)}/genres")


def film_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize films, credits and people into one table, including films with no credits."""
    return documents.flatten_credits(Catalogue.from_parquet(spark, source_dir))


def film_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize films, genre links and genres into one table, including films with no genres."""
    return documents.flatten_genres(Catalogue.from_parquet(spark, source_dir))


def project_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each film's scalar document fields, renamed to match the index schema."""
    return documents.select_scalar_fields(read_table(spark, source_dir, "film_work"))


def people_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each film's distinct directors, actors and writers; people who share a name remain separate entries."""
    catalogue = Catalogue.from_parquet(spark, source_dir)
    return documents.with_people(catalogue.films, catalogue).select(
        "id", *PEOPLE_LIST_COLUMNS.values()
    )


def names_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each film's director, actor and writer names, deduplicated by name within each role."""
    catalogue = Catalogue.from_parquet(spark, source_dir)
    return documents.with_people(catalogue.films, catalogue).select(
        "id", *NAME_LIST_COLUMNS.values()
    )


def genre_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each film's distinct genre names."""
    catalogue = Catalogue.from_parquet(spark, source_dir)
    return documents.with_genre_names(catalogue.films.select("id"), catalogue)


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stored documents, filling null descriptions with a placeholder and null name lists with empty arrays."""
    return documents.with_defaults(read_table(spark, source_dir, "movie_index"))

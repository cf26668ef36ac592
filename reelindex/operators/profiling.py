"""Catalogue data quality checks: column profiling for reconciliation, and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.operators.ordering import union_all
from reelindex.schemas import ROLES, TABLE_SCHEMAS
from reelindex.sources.catalogue import Catalogue

CHECKS = {
    "person_film_work": (
        "credit_no_film",
        "credit_no_person",
        "credit_other_role",
        "credit_repeated",
    ),
    "genre_film_work": ("tag_no_film", "tag_no_genre", "tag_repeated"),
    "film_work": ("film_no_credit", "film_no_tag", "film_no_time"),
    "person": ("person_no_time",),
    "genre": ("genre_no_time",),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts, with one row per table and column."""

    def build_column_stats(table_name: str, column: str) -> Column:
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )

    return union_all(
        df.select(
            F.inline(
                F.array(*[build_column_stats(name, column) for column in df.columns])
            )
        )
        for name, df in tables.items()
    )


def _with_exists_flag(
    df: DataFrame, key_col: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``key_col`` is in ``ids``, a single column of unique values."""
    return df.join(
        ids.toDF(key_col).withColumn(flag_col, F.lit(True)), key_col, "left"
    ).fillna({flag_col: False})


def _explode_failures(df: DataFrame, table: str, **failure_counts: Column) -> DataFrame:
    """Return one row for each input row and check with a positive failure count."""
    key_cols = ["id"] if "id" in df.columns else TABLE_SCHEMAS[table].names
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            failure_counts[name].cast("long").alias("failing_rows"),
        )
        for name in CHECKS[table]
    ]
    failures = df.select(*key_cols, F.inline(F.array(*check_results))).filter(
        F.col("failing_rows") > 0
    )
    row_key = F.map_from_arrays(F.lit(key_cols), F.array(*key_cols))
    return failures.select(
        "check_name",
        F.lit(table).alias("table_name"),
        row_key.alias("row"),
        "failing_rows",
    )


def find_integrity_failures(catalogue: Catalogue) -> DataFrame:
    """Return every row that fails a check, identifying links by all their columns and entities by id.

    Duplicate links are reported once, with their count in ``failing_rows``.
    """
    row_count = F.col("count")
    missing_timestamp = F.col("updated_at").isNull()

    def check_foreign_keys(table: str, entity: str) -> DataFrame:
        links = catalogue.table(table).groupBy(*TABLE_SCHEMAS[table].names).count()
        links = _with_exists_flag(
            links, "film_work_id", catalogue.films.select("id"), "has_film"
        )
        return _with_exists_flag(
            links, f"{entity}_id", catalogue.table(entity).select("id"), f"has_{entity}"
        )

    credit_failures = _explode_failures(
        check_foreign_keys("person_film_work", "person"),
        "person_film_work",
        credit_no_film=F.when(~F.col("has_film"), row_count),
        credit_no_person=F.when(~F.col("has_person"), row_count),
        credit_other_role=F.when(F.col("role").isin(*ROLES), 0).otherwise(row_count),
        credit_repeated=row_count - 1,
    )
    tag_failures = _explode_failures(
        check_foreign_keys("genre_film_work", "genre"),
        "genre_film_work",
        tag_no_film=F.when(~F.col("has_film"), row_count),
        tag_no_genre=F.when(~F.col("has_genre"), row_count),
        tag_repeated=row_count - 1,
    )
    films = _with_exists_flag(
        catalogue.films,
        "id",
        catalogue.credits.select("film_id").distinct(),
        "has_credit",
    )
    films = _with_exists_flag(
        films, "id", catalogue.tags.select("film_id").distinct(), "has_tag"
    )
    film_failures = _explode_failures(
        films,
        "film_work",
        film_no_credit=~F.col("has_credit"),
        film_no_tag=~F.col("has_tag"),
        film_no_time=missing_timestamp,
    )
    person_failures = _explode_failures(
        catalogue.persons, "person", person_no_time=missing_timestamp
    )
    genre_failures = _explode_failures(
        catalogue.genres, "genre", genre_no_time=missing_timestamp
    )
    return union_all(
        [credit_failures, tag_failures, film_failures, person_failures, genre_failures]
    )


def summarize_integrity(catalogue: Catalogue, failures: DataFrame) -> DataFrame:
    """Return the checked and failing row counts for every check, including checks that passed."""
    checked_counts = union_all(
        catalogue.table(table)
        .agg(F.count("*").alias("checked_rows"))
        .select(F.explode(F.lit(list(check_names))).alias("check_name"), "checked_rows")
        for table, check_names in CHECKS.items()
    )
    failure_counts = failures.groupBy("check_name").agg(
        F.sum("failing_rows").alias("failing_rows")
    )
    return checked_counts.join(failure_counts, "check_name", "left").fillna(0)

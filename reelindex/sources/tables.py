"""Read the input tables, stored in one folder as ``<name>.parquet``, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions.analyzer import Analyzer
from reelindex.schemas import TABLE_SCHEMAS, require_columns


def read_table(
    spark: SparkSession, source_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read an input table using its declared schema.

    Declared columns that are missing from the Parquet files are filled with nulls. With ``verify``, a file footer
    is checked first and missing columns raise ``SchemaError`` instead.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if verify:
        require_columns(
            spark.read.parquet(path).schema, TABLE_SCHEMAS[name], f"table {name}"
        )
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(path)
        .select(*TABLE_SCHEMAS[name].names)
    )


def read_analyzer(spark: SparkSession, source_dir: str) -> Analyzer:
    """Build an analyzer from the English and Russian rows of ``stop_words``.

    Stop words are configuration and don't grow with the data, so they are collected and used as plan literals.
    """
    stop_words_df = read_table(spark, source_dir, "stop_words").dropna()
    rows = stop_words_df.filter(F.col("lang").isin("en", "ru")).collect()
    return Analyzer(
        english_stop_words=frozenset(row.word for row in rows if row.lang == "en"),
        russian_stop_words=frozenset(row.word for row in rows if row.lang == "ru"),
    )

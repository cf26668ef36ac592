"""Writer for the bulk-load NDJSON format: an action line followed by a source line for each document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import finite_or_null
from reelindex.functions.json_values import to_json_with_nulls
from reelindex.schemas import DOCUMENT_SCHEMA, DOCUMENT_COLUMNS, enforce_schema

INDEX_NAME = "movies"


def _action_line(index_name: str) -> Column:
    target = F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id"))
    return F.to_json(F.struct(target.alias("index")))


def _source_line() -> Column:
    # JSON cannot represent NaN or infinity.
    return to_json_with_nulls(
        F.struct(*DOCUMENT_COLUMNS).withField(
            "imdb_rating", finite_or_null(F.col("imdb_rating"))
        )
    )


def build_bulk_entries(documents: DataFrame, index_name: str = INDEX_NAME) -> DataFrame:
    """Serialize documents as (id, entry). An entry holds both lines, so they stay in the same file or request."""
    entry = F.concat_ws("\n", _action_line(index_name), _source_line())
    return enforce_schema(documents, DOCUMENT_SCHEMA, "bulk load").select(
        "id", entry.alias("entry")
    )


def write_bulk_files(
    documents: DataFrame, path: str, index_name: str = INDEX_NAME
) -> None:
    """Overwrite ``path`` with UTF-8 text files, each a self-contained bulk payload."""
    build_bulk_entries(documents, index_name).select("entry").write.mode(
        "overwrite"
    ).text(path)

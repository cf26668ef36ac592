"""Schema definitions for the input tables and the search document."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


class SchemaError(ValueError):
    """Raised when a table's columns do not match the expected schema."""


def build_schema(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parents`` followed by nullable ``columns``."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Tables with an update timestamp, which allows change detection.
ENTITIES = ("film_work", "person", "genre")

# Roles included in documents, and the two array columns that each one populates.
ROLES = ("director", "actor", "writer")
PEOPLE_LIST_COLUMNS = {role: f"{role}s" for role in ROLES}
NAME_LIST_COLUMNS = {role: f"{role}s_names" for role in ROLES}

PERSON_ARRAY = ArrayType(build_schema(id=STRING, name=STRING))
DOCUMENT_SCHEMA = build_schema(
    id=STRING,
    imdb_rating=DOUBLE,
    genres=STRING_ARRAY,
    title=STRING,
    description=STRING,
    directors_names=STRING_ARRAY,
    actors_names=STRING_ARRAY,
    writers_names=STRING_ARRAY,
    directors=PERSON_ARRAY,
    actors=PERSON_ARRAY,
    writers=PERSON_ARRAY,
)
DOCUMENT_COLUMNS = tuple(DOCUMENT_SCHEMA.names)
CONTENT_COLUMNS = DOCUMENT_COLUMNS[1:]

TABLE_SCHEMAS = {
    "film_work": build_schema(
        id=STRING,
        title=STRING,
        description=STRING,
        rating=DOUBLE,
        type=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "person": build_schema(id=STRING, full_name=STRING, updated_at=TIMESTAMP),
    "genre": build_schema(id=STRING, name=STRING, updated_at=TIMESTAMP),
    "person_film_work": build_schema(
        film_work_id=STRING, person_id=STRING, role=STRING
    ),
    "genre_film_work": build_schema(film_work_id=STRING, genre_id=STRING),
    "sync_marks": build_schema(mark_key=STRING, mark_value=STRING),
    "movie_index": DOCUMENT_SCHEMA,
    "change_feed": build_schema(
        change_id=LONG,
        entity=STRING,
        id=STRING,
        updated_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "raw_documents": build_schema(
        submission_id=LONG, doc_id=STRING, received_at=TIMESTAMP, raw=STRING
    ),
    "bulk_responses": build_schema(
        response_id=LONG,
        request_id=LONG,
        attempt=INT,
        sent_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "search_requests": build_schema(
        search_id=LONG,
        kind=STRING,
        query_text=STRING,
        role=STRING,
        person_id=STRING,
        field_name=STRING,
        field_values=STRING_ARRAY,
        min_rating=DOUBLE,
        max_rating=DOUBLE,
    ),
    "stop_words": build_schema(word=STRING, lang=STRING),
}


def require_columns(
    actual_schema: StructType, expected_schema: StructType, context: str
) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type. Nullability is ignored."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{context}: {'; '.join(errors)}")


def enforce_schema(
    df: DataFrame, expected_schema: StructType, context: str
) -> DataFrame:
    """Select columns in schema order, raising ``SchemaError`` on a missing, mistyped or unexpected column."""
    unexpected_columns = [
        name for name in df.columns if name not in expected_schema.names
    ]
    if unexpected_columns:
        raise SchemaError(
            f"{context}: undeclared columns {', '.join(unexpected_columns)}"
        )
    require_columns(df.schema, expected_schema, context)
    return df.select(*expected_schema.names)

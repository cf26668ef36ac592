"""Validate raw JSON submissions against the strict document schema and cast valid ones to typed columns."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reelindex.functions import json_values as J
from reelindex.functions.columns import bind, finite_or_null, evaluate_once
from reelindex.runtime import ensure_parallelism
from reelindex.schemas import (
    DOCUMENT_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    PERSON_ARRAY,
    PEOPLE_LIST_COLUMNS,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
)
from reelindex.sources.marks import parse_mark_column

VALID = "valid"
# Supported types for top-level fields added to the document schema.
ADDABLE_TYPES = (STRING, STRING_ARRAY, DOUBLE, INT, LONG, TIMESTAMP)


def _conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check whether a JSON value can be stored as ``data_type``. Null and missing values always pass."""
    if isinstance(data_type, ArrayType):
        conforms = F.forall(
            J.as_list(value),
            lambda element: _conforms_to_type(element, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        conforms = bind(
            J.members(value),
            lambda members: members.isNotNull()
            & _conforms_to_schema(members, data_type),
        )
    elif data_type == DOUBLE:
        # Search engines store the rating as a 32-bit float, so it must stay finite after that cast.
        text = value.try_cast("string")
        conforms = (
            text.rlike(rf"\A{J.NUMBER}\z")
            & finite_or_null(text.try_cast("double").cast("float")).isNotNull()
        )
    elif data_type in (INT, LONG):
        conforms = (
            value.try_cast("string").rlike(r"\A-?[0-9]+\z")
            & _cast_value(value, data_type).isNotNull()
        )
    elif data_type == TIMESTAMP:
        conforms = _cast_value(value, data_type).isNotNull()
    else:
        conforms = J.is_scalar(value)
    return J.is_null_or_missing(value) | conforms


def _conforms_to_schema(members: Column, schema: StructType) -> Column:
    return reduce(
        and_,
        [_conforms_to_type(members[field.name], field.dataType) for field in schema],
    )


def _cast_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        singleton_array = F.when(
            ~J.is_null_or_missing(value), F.array(value.try_cast(data_type.elementType))
        )
        return F.coalesce(value.try_cast(data_type), singleton_array)
    if data_type == TIMESTAMP:
        return parse_mark_column(value.try_cast("string"))
    return value.try_cast(data_type)


def _unknown_keys(
    body: Column, document_schema: StructType = DOCUMENT_SCHEMA
) -> dict[str, Column]:
    """Return the distinct undeclared keys by parent: '' for the top level, otherwise the people list column."""

    def keys_not_in_schema(keys: Column, schema: StructType) -> Column:
        return F.array_except(F.coalesce(keys, F.array()), F.lit(schema.names))

    keys_by_parent = {"": keys_not_in_schema(F.map_keys(body), document_schema)}
    for column in PEOPLE_LIST_COLUMNS.values():
        keys = F.transform(
            J.as_list(body[column]), lambda person: F.map_keys(J.members(person))
        )
        keys_by_parent[column] = keys_not_in_schema(
            F.flatten(F.array_compact(keys)), PERSON_ARRAY.elementType
        )
    return keys_by_parent


def _with_parsed_body(submissions: DataFrame) -> DataFrame:
    """Add ``body``: the JSON object in ``raw`` parsed as a map, or null if it is malformed.

    Numbers are quoted before parsing so that a title such as ``1.50`` keeps its exact text. This is lossless
    because the schema accepts numbers and strings interchangeably.
    """
    body = bind(
        J.quote_numbers(F.col("raw")),
        lambda text: J.parse_strict_json(text, "map<string,variant>"),
    )
    return ensure_parallelism(submissions).select(
        "*", evaluate_once(body).alias("body")
    )


@cache
def _validation_verdict(schema: StructType) -> Column:
    """Return the first validation error in ``body``, or 'valid'. Memoized because the expression is large."""
    body = F.col("body")
    unknown_top_level, *unknown_nested = _unknown_keys(body, schema).values()
    integer_fields = [field.name for field in schema if field.dataType in (INT, LONG)]
    json_number_checks = [
        J.is_null_or_missing(body[name]) | J.is_number_at(F.col("raw"), name)
        for name in integer_fields
    ]
    return (
        F.when(body.isNull(), "malformed")
        .when(F.size(unknown_top_level) > 0, "unknown_field")
        .when(F.size(F.concat(*unknown_nested)) > 0, "unknown_nested")
        .when(
            reduce(and_, json_number_checks, _conforms_to_schema(body, schema)), VALID
        )
        .otherwise("bad_type")
    )


@cache
def _typed_content(schema: StructType) -> Column:
    columns = [
        _cast_value(F.col("body")[field.name], field.dataType).alias(field.name)
        for field in schema
        if field.name != "id"
    ]
    return F.when(F.col("verdict") == VALID, F.struct(*columns))


def with_verdicts(
    submissions: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Add the validation result as ``verdict`` and, for valid rows, the typed ``content``.

    In an extended ``schema``, integer fields require an in-range JSON number with no fraction or exponent, and
    timestamp fields require a string with a date, time and UTC offset.
    """
    validated = _with_parsed_body(submissions).withColumn(
        "verdict", evaluate_once(_validation_verdict(schema))
    )
    return validated.withColumn("content", _typed_content(schema)).drop("body")


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return valid submissions as documents, with ``submission_id`` and ``received_at``.

    The document id comes from ``doc_id``; any id in the body is ignored.
    """
    valid = validated.filter(F.col("verdict") == VALID)
    return valid.select(
        "submission_id", F.col("doc_id").alias("id"), "content.*", "received_at"
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return invalid submissions with their ``verdict`` and original raw text."""
    return validated.filter(F.col("verdict") != VALID).drop("content")


def report_unknown_keys(submissions: DataFrame) -> DataFrame:
    """Report submission and document counts and first/last seen timestamps for each undeclared key."""
    keys_by_parent = [
        F.struct(F.lit(parent).alias("parent"), keys.alias("keys"))
        for parent, keys in _unknown_keys(F.col("body")).items()
    ]
    return (
        _with_parsed_body(submissions)
        .select("doc_id", "received_at", F.inline(F.array(*keys_by_parent)))
        .withColumn("field_key", F.explode("keys"))
        .groupBy("parent", "field_key")
        .agg(
            F.count("*").alias("submissions"),
            F.count_distinct("doc_id").alias("documents"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )

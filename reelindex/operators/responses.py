"""Analysis of load failures in the bulk response log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import evaluate_once
from reelindex.functions.json_values import Tolerant
from reelindex.operators.ordering import latest_per_key, number_rows
from reelindex.runtime import materialize, ensure_parallelism

SUCCESS_STATUSES = (200, 201)


def is_transient_failure(status: Column | int) -> Column | bool:
    """Return whether the status is retryable: throttling (429) or a server error (5xx)."""
    return (status == 429) | (status >= 500)


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Return one row per response item with a 1-based ``item_no``, or one row numbered 0 if there are no items.

    ``failure`` gives the reason for a request-level failure. Duplicate responses are kept: callers deduplicate
    the narrow parsed rows to avoid shuffling response bodies.
    """

    def json_col(name: str) -> Tolerant:
        return Tolerant(F.col(name))

    http_status = F.col("http_status")
    failure = (
        F.when(http_status.isNull(), "connection_lost")
        .when(http_status >= 400, "http_error")
        .when(~json_col("body").is_object(), "unreadable_body")
    )
    meta_cols = ["response_id", "request_id", "sent_at", "http_status"]
    return (
        ensure_parallelism(responses)
        .select(
            *meta_cols,
            evaluate_once(
                F.when(http_status < 400, Tolerant.parse(F.col("body")).text)
            ).alias("body"),
        )
        .select(
            *meta_cols,
            failure.alias("failure"),
            json_col("body").members("items").alias("body"),
        )
        .select(
            *meta_cols,
            "failure",
            F.posexplode_outer(json_col("body.items").elements()).alias(
                "offset", "item"
            ),
        )
        .withColumn("item", evaluate_once(json_col("item").members("index")))
        .withColumn(
            "item",
            evaluate_once(json_col("item.index").members("_id", "status", "error")),
        )
        .withColumn("error", json_col("item.error").members("type", "reason"))
        .select(
            *meta_cols,
            "failure",
            F.coalesce(F.col("offset") + 1, F.lit(0)).alias("item_no"),
            json_col("item._id").string().alias("doc_id"),
            json_col("item.status").integer().alias("status"),
            json_col("item.error").is_object().alias("has_error"),
            json_col("error.type").string().alias("error_type"),
            json_col("error.reason").string().alias("reason"),
        )
    )


def extract_errors(responses: DataFrame) -> DataFrame:
    """Return failed requests (``item_no`` 0) and items rejected within successful HTTP responses."""
    request_failed = F.col("failure").isNotNull()
    errors = explode_response_items(responses).filter(
        request_failed | F.col("has_error")
    )
    return errors.select(
        "response_id",
        "item_no",
        "request_id",
        "doc_id",
        F.when(request_failed, F.col("http_status"))
        .otherwise(F.col("status"))
        .alias("status"),
        F.coalesce("failure", "error_type").alias("error_type"),
        "reason",
    ).distinct()


def extract_acknowledgements(responses: DataFrame) -> DataFrame:
    """Return (id, sent_at) for each item that acknowledges a successful document write."""
    acknowledged = explode_response_items(responses).filter(
        F.col("status").isin(*SUCCESS_STATUSES)
    )
    return acknowledged.select(F.col("doc_id").alias("id"), "sent_at").dropna()


def find_retryable_ids(responses: DataFrame) -> DataFrame:
    """Return (id, last_status, failed_at) for documents whose latest outcome is a transient failure."""
    order_by = ["sent_at", "response_id", "item_no"]
    outcomes = (
        explode_response_items(responses)
        .select("doc_id", "status", *order_by)
        .dropna(subset="doc_id")
    )
    retryable = latest_per_key(outcomes, ["doc_id"], order_by).filter(
        is_transient_failure(F.col("status"))
    )
    return retryable.select("doc_id", "status", "sent_at").toDF(
        "id", "last_status", "failed_at"
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive attempts when the index was unavailable, and count requests never delivered.

    Uses gaps and islands: the difference between an attempt's row number among all attempts and among the
    failed ones is constant within a run, so it identifies the run.
    """
    status = F.col("http_status")
    attempts = responses.select(
        "response_id", "request_id", "sent_at", "http_status"
    ).distinct()
    attempts = number_rows(attempts, ["sent_at", "response_id"]).withColumnRenamed(
        "position", "turn"
    )
    failed_attempts = number_rows(
        attempts.filter(status.isNull() | is_transient_failure(status)), ["turn"]
    )

    request_stats = failed_attempts.groupBy(
        (F.col("turn") - F.col("position")).alias("run"), "request_id"
    ).agg(
        F.min("turn").alias("turn"),
        F.min_by("response_id", "turn").alias("response_id"),
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.count("*").alias("attempts"),
    )
    delivered = (
        attempts.filter(status < 400)
        .select("request_id", F.lit(True).alias("delivered"))
        .distinct()
    )
    return (
        request_stats.join(materialize(delivered), "request_id", "left")
        .groupBy("run")
        .agg(
            F.min_by("response_id", "turn").alias("first_response_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.count("*").alias("requests"),
            F.count_if(F.col("delivered").isNull()).alias("lost_requests"),
        )
        .drop("run")
    )

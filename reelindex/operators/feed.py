"""Timing analysis for the change feed: late-arriving notices, edit bursts and indexing latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelindex.functions.columns import (
    MICROSECOND,
    floor_div,
    micros_between,
    period_number,
)
from reelindex.runtime import materialize
from reelindex.schemas import ENTITIES

POLL_INTERVAL = timedelta(seconds=30)
_POLLS_PER_BUCKET = 4096


def filter_valid_notices(feed: DataFrame) -> DataFrame:
    """Keep the notices that refer to a tracked table and have a non-null ``updated_at``."""
    return feed.filter(
        F.col("entity").isin(*ENTITIES) & F.col("updated_at").isNotNull()
    )


def delay_micros() -> Column:
    """Return the microseconds from an edit to the arrival of its notice. Clock skew can make this negative."""
    return micros_between("updated_at", "received_at")


def _preceding_max(column: str, order_by: str, *partition_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(column).over(window)


def find_late_notices(
    feed: DataFrame, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Return the notices that polling would miss because ``updated_at`` is at or before the watermark.

    The watermark is a running maximum over earlier polls. It is computed within buckets of polls and then across
    buckets, so no window partition holds more than one bucket of polls, regardless of the feed's length or volume.
    """
    notices = filter_valid_notices(feed).withColumn(
        "poll", period_number("received_at", poll_interval)
    )
    polls = notices.groupBy("entity", "poll").agg(F.max("updated_at").alias("newest"))
    polls = polls.withColumn("stretch", floor_div(F.col("poll"), _POLLS_PER_BUCKET))
    buckets = polls.groupBy("entity", "stretch").agg(F.max("newest").alias("newest"))
    bucket_watermarks = buckets.select(
        "entity",
        "stretch",
        _preceding_max("newest", "stretch", "entity").alias("carried"),
    )
    watermark = F.greatest(
        "carried", _preceding_max("newest", "poll", "entity", "stretch")
    )
    watermarks = polls.join(bucket_watermarks, ["entity", "stretch"]).select(
        "entity", "poll", watermark.alias("mark")
    )

    late_notices = notices.join(materialize(watermarks), ["entity", "poll"]).filter(
        F.col("updated_at") <= F.col("mark")
    )
    lateness = micros_between("updated_at", "mark").alias("behind_micros")
    return late_notices.select(
        "change_id", "entity", "id", "updated_at", "mark", lateness
    ).distinct()


def merge_bursts(bursts: DataFrame, edits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge new, deduplicated edits into stored bursts: sessions of edits to one row at most ``max_gap`` apart.

    Returns the new and updated bursts, plus a tombstone (``edits`` = 0) for each burst merged into an earlier one.
    Edits in the same time bucket of length ``max_gap`` always share a burst, so they are pre-aggregated. The window
    partition for a hot key is therefore bounded by its time span rather than its edit count.
    """
    key_columns = ["entity", "id"]
    is_stored = F.col("is_stored")
    new_segments = edits.groupBy(
        *key_columns, period_number("updated_at", max_gap)
    ).agg(
        F.min("updated_at").alias("first_edit"),
        F.max("updated_at").alias("last_edit"),
        F.count("*").alias("edits"),
    )
    stored_bursts = bursts.join(
        edits.select(*key_columns).distinct(), key_columns, "left_semi"
    ).withColumn("is_stored", F.lit(True))
    segments = stored_bursts.unionByName(
        new_segments.select(*bursts.columns).withColumn("is_stored", F.lit(False))
    )

    gap_micros = micros_between(
        _preceding_max("last_edit", "first_edit", *key_columns), "first_edit"
    )
    burst_boundary = F.when(
        gap_micros.isNull() | (gap_micros > max_gap // MICROSECOND), F.col("first_edit")
    )
    burst_start = F.max("opening").over(
        Window.partitionBy(*key_columns).orderBy("first_edit")
    )
    segments = segments.withColumn("opening", burst_boundary).withColumn(
        "start", burst_start
    )

    # A stored burst whose start time changes also emits a tombstone (zero edits) under its old start time.
    start_times = F.array_distinct(
        F.array(
            "start", F.when(is_stored, F.col("first_edit")).otherwise(F.col("start"))
        )
    )
    is_current_start = F.col("first_edit") == F.col("start")
    by_burst = segments.withColumn("first_edit", F.explode(start_times)).groupBy(
        *key_columns, "first_edit"
    )
    return (
        by_burst.agg(
            F.max("last_edit").alias("last_edit"),
            F.sum(F.when(is_current_start, F.col("edits")).otherwise(0)).alias("edits"),
            F.bool_and(is_stored & is_current_start).alias("unchanged"),
        )
        .filter(~F.col("unchanged"))
        .drop("unchanged")
    )


def join_first_acknowledgement(
    notices: DataFrame, acks: DataFrame, timeout: timedelta
) -> DataFrame:
    """Add ``indexed_at`` to each notice: the earliest ``sent_at`` for its id in [received_at, received_at + timeout].

    This is a forward as-of join. To avoid pairing every notice with every acknowledgement, the two are unioned,
    partitioned by id and time bucket, and sorted latest first. Each acknowledgement is also replicated into the
    previous bucket.
    """
    time_bucket = period_number("at", timeout)
    notice_events = notices.withColumn("at", F.col("received_at")).withColumn(
        "period", time_bucket
    )
    ack_events = acks.withColumn("at", F.col("sent_at")).withColumn(
        "period", F.explode(F.array(time_bucket, time_bucket - 1))
    )
    lookahead_window = Window.partitionBy("id", "period").orderBy(F.desc("at"))
    events = notice_events.unionByName(ack_events, allowMissingColumns=True)
    events = events.withColumn("next_ack", F.min("sent_at").over(lookahead_window))
    is_within_timeout = (
        micros_between("received_at", "next_ack") <= timeout // MICROSECOND
    )
    return events.filter(F.col("sent_at").isNull()).select(
        *notices.columns,
        F.when(is_within_timeout, F.col("next_ack")).alias("indexed_at")
    )

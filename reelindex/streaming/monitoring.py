"""Streaming jobs that monitor the change feed: rebuild queue, hourly change rates, edit bursts and indexing lag."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions.columns import MICROSECOND, micros_between, period_start
from reelindex.operators import feed
from reelindex.operators.changes import map_changes_to_films
from reelindex.operators.responses import extract_acknowledgements
from reelindex.runtime import cached
from reelindex.schemas import ENTITIES, LONG, STRING, TIMESTAMP, build_schema
from reelindex.sinks.keyed_table import DELETED, KeyedTable
from reelindex.sinks.tables import BatchLog
from reelindex.sources.catalogue import Catalogue
from reelindex.streaming.job import StreamJob

HOUR = timedelta(hours=1)


def _totals_struct() -> Column:
    return F.struct(
        F.sum("notices").alias("notices"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def _aggregate_notice_totals(df: DataFrame, *key_columns: str) -> DataFrame:
    return (
        df.groupBy(*key_columns)
        .agg(_totals_struct().alias("totals"))
        .select(*key_columns, "totals.*")
    )


class RebuildQueue(StreamJob):
    """Tracks the films affected by change notices, with each film's notice count and first and last arrival times.

    Each batch appends its own totals without reading the queue.
    """

    def __init__(
        self, spark: SparkSession, path: str, open_catalogue: Callable[[], Catalogue]
    ):
        super().__init__(spark, path)
        self.open_catalogue = open_catalogue
        schema = build_schema(
            id=STRING,
            notices=LONG,
            first_received_at=TIMESTAMP,
            last_received_at=TIMESTAMP,
        )
        self.queue = KeyedTable(
            spark, f"{path}/queue", schema, ["id"], fold=_totals_struct()
        )

    def prepare(self, notices_df: DataFrame) -> DataFrame:
        valid_df = notices_df.filter(
            F.col("entity").isin(*ENTITIES) & F.col("id").isNotNull()
        )
        return valid_df.drop("updated_at").dropDuplicates(["change_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        catalogue = self.open_catalogue()
        received_at = F.col("received_at")
        initial_totals = {
            "notices": F.lit(1),
            "first_received_at": received_at,
            "last_received_at": received_at,
        }
        # Pre-aggregate per edited row to limit fan-out when a frequently edited person is joined to their films.
        with cached(
            _aggregate_notice_totals(
                batch_df.withColumns(initial_totals), "entity", "id"
            )
        ) as edit_totals_df:
            affected_films_df = (
                map_changes_to_films(catalogue, edit_totals_df)
                .distinct()
                .withColumn("id", F.col("film_id"))
            )
            with cached(
                _aggregate_notice_totals(affected_films_df, "id")
            ) as film_totals_df:
                self.queue.merge(
                    catalogue.existing(film_totals_df, id="film_work"), run=batch_id
                )

    def result(self) -> DataFrame:
        return self.queue.read()


class ChangeRates(StreamJob):
    """Aggregates notice counts, distinct edited rows and delivery delay by tracked table and edit hour."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, slow_after: timedelta = feed.POLL_INTERVAL
    ):
        super().__init__(spark, path)
        self.slow_after = slow_after
        metric_types = dict.fromkeys(
            ["notices", "distinct_ids", "slow_notices", "max_delay_micros"], LONG
        )
        schema = build_schema(entity=STRING, hour_start=TIMESTAMP, **metric_types)
        self.rates = KeyedTable(
            spark, f"{path}/rates", schema, ["entity", "hour_start"]
        )

    def prepare(self, notices_df: DataFrame) -> DataFrame:
        # Streaming aggregations don't support distinct counts. Instead, explode each notice into two events,
        # one for its arrival and one for its row being edited in that hour, then deduplicate and count them.
        is_arrival = F.col("is_arrival")
        exploded_df = feed.filter_valid_notices(notices_df).withColumn(
            "is_arrival", F.explode(F.lit([True, False]))
        )
        events_df = exploded_df.select(
            "entity",
            period_start("updated_at", HOUR).alias("hour_start"),
            F.when(is_arrival, F.col("change_id")).alias("change_id"),
            F.when(is_arrival, feed.delay_micros()).alias("delay"),
            F.when(~is_arrival, F.col("id")).alias("id"),
        )
        by_hour = events_df.dropDuplicates().groupBy("entity", "hour_start")
        return by_hour.agg(
            F.count("change_id").alias("notices"),
            F.count("id").alias("distinct_ids"),
            F.count_if(F.col("delay") > self.slow_after // MICROSECOND).alias(
                "slow_notices"
            ),
            F.max("delay").alias("max_delay_micros"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.merge(batch_df, run=batch_id)

    def result(self) -> DataFrame:
        return self.rates.read()


class EditBursts(StreamJob):
    """Sessionizes a row's edits at most ``gap`` apart into bursts. Late notices may extend or merge stored bursts."""

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = feed.POLL_INTERVAL
    ):
        super().__init__(spark, path)
        self.gap = gap
        schema = build_schema(
            entity=STRING,
            id=STRING,
            first_edit=TIMESTAMP,
            last_edit=TIMESTAMP,
            edits=LONG,
        )
        self.bursts = KeyedTable(
            spark,
            f"{path}/bursts",
            schema,
            ["entity", "id", "first_edit"],
            sort_by=["last_edit"],
        )

    def prepare(self, notices_df: DataFrame) -> DataFrame:
        return (
            feed.filter_valid_notices(notices_df)
            .select("entity", "id", "updated_at")
            .dropna()
            .dropDuplicates()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_micros, max_micros = batch_df.agg(
            F.unix_micros(F.min("updated_at")), F.unix_micros(F.max("updated_at"))
        ).first()
        if min_micros is None:
            return
        # Files are sorted by time, so this filter skips those with no burst within ``gap`` of the batch's time range.
        gap_micros = self.gap // MICROSECOND
        candidate_bursts_df = self.bursts.read().filter(
            (F.col("last_edit") >= F.timestamp_micros(F.lit(min_micros - gap_micros)))
            & (
                F.col("first_edit")
                <= F.timestamp_micros(F.lit(max_micros + gap_micros))
            )
        )
        changed_bursts_df = feed.merge_bursts(candidate_bursts_df, batch_df, self.gap)
        self.bursts.merge(
            changed_bursts_df.withColumn(DELETED, F.col("edits") == 0), run=batch_id
        )

    def result(self) -> DataFrame:
        return self.bursts.read()


class IndexLag(StreamJob):
    """Matches each film notice to the first acknowledgement that follows it within ``ack_timeout``.

    A stream-stream outer join would require watermarks, which drop late rows. Instead, both sides are
    stored, and each batch recomputes the matches for the notices it could affect.
    """

    inputs = ("change_feed", "bulk_responses")

    def __init__(self, spark: SparkSession, path: str, ack_timeout: timedelta = HOUR):
        super().__init__(spark, path)
        self.patience = ack_timeout
        schema = build_schema(
            change_id=LONG, id=STRING, received_at=TIMESTAMP, indexed_at=TIMESTAMP
        )
        self.matches = KeyedTable(spark, f"{path}/matches", schema, ["change_id"])
        self.acks = BatchLog(
            spark,
            f"{path}/acknowledgements",
            build_schema(id=STRING, sent_at=TIMESTAMP),
        )

    def prepare(self, notices_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        film_notices_df = notices_df.filter(
            (F.col("entity") == "film_work") & F.col("id").isNotNull()
        )
        arrivals_df = film_notices_df.select("change_id", "id", "received_at")
        return arrivals_df.unionByName(
            extract_acknowledgements(responses_df), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_micros = F.unix_micros(F.coalesce("received_at", "sent_at"))
        min_micros, max_micros = batch_df.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if min_micros is None:
            return
        # Read only the batch's time range, padded by the timeout; stored rows outside it can't affect the result.
        timeout_micros = self.patience // MICROSECOND
        time_range = F.timestamp_micros(
            F.lit(min_micros - timeout_micros)
        ), F.timestamp_micros(F.lit(max_micros + timeout_micros))
        batch_ids_df = batch_df.select("id").distinct()

        def filter_candidates(stored_df: DataFrame, time_column: str) -> DataFrame:
            return stored_df.filter(F.col(time_column).between(*time_range)).join(
                batch_ids_df, "id", "left_semi"
            )

        self.acks.append(batch_df.select("id", "sent_at").dropna().distinct(), batch_id)
        stored_matches_df = filter_candidates(
            self.matches.read(), "received_at"
        ).filter(F.unix_micros("received_at") <= max_micros)
        notices_df = (
            stored_matches_df.drop("indexed_at")
            .unionByName(batch_df.drop("sent_at").dropna())
            .distinct()
        )
        acks_df = filter_candidates(self.acks.read(), "sent_at")
        self.matches.merge(
            feed.join_first_acknowledgement(notices_df, acks_df, self.patience),
            run=batch_id,
        )

    def result(self) -> DataFrame:
        return self.matches.read().withColumn(
            "lag_micros", micros_between("received_at", "indexed_at")
        )

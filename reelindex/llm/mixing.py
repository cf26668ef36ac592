"""Mix sources according to target weights, where a document may belong to several sources.

Spark aggregates the corpus to one row per *pattern*, a distinct set of sources. A min-cost flow then allocates each
pattern's tokens to the source quotas. A pattern's marginal cost increases with use, which spreads repetition as evenly
as source membership allows. Finally, Spark samples the documents that make up each flow.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelindex.llm.corpus import document_key, store, join_results
from reelindex.llm.texts import WORD
from reelindex.runtime import create_local_df, ensure_parallelism

# The flow network scales with the number of weights, not corpus size. This guards against using a unique key as source.
MAX_PATTERNS = 200_000
# Number of times a pattern's marginal token cost increases per pass over its documents.
COST_STEPS_PER_EPOCH = 16
# A key (id and text) with more rows than this is considered skewed and is split across tasks.
MAX_GROUP = 1024
# Lookahead for backfilling a flow past its end, in multiples of the maximum and the average document size.
FILL_LONGEST, FILL_AVERAGE = 4, 256
# A shortfall below this fraction of a pattern's total flow does not justify starting another epoch.
TOLERANCE = 0.005

Source = str | None
Pattern = tuple[Source, ...]


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return F.zeroifnull(F.regexp_count(F.col("text").cast("string"), F.lit(WORD))).cast(
        "long"
    )


def allocate_by_weight(
    total: int, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's limit to the other sources."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    targets = dict.fromkeys(limits, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        target = min(
            limits[source], remaining * active_weights[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


class _ResidualNetwork:
    """The residual network between patterns and their source quotas."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.missing = dict(quotas)
        self.flows: dict[Source, Counter[Pattern]] = defaultdict(Counter)

    def _augmenting_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find a path to an unfilled quota by BFS. Each pattern after the first diverts flow from the previous source."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path = queue.popleft()
            for source in (source for source in pattern if source not in visited):
                visited.add(source)
                next_path = [*path, (pattern, source)]
                if self.missing[source]:
                    return next_path
                queue.extend(
                    (supplier, next_path)
                    for supplier, amount in self.flows[source].items()
                    if amount
                )
        return []

    def push(self, pattern: Pattern, supply: int) -> bool:
        """Push a pattern's tokens to the quotas, rerouting existing flow as needed. Return whether all were allocated."""
        while supply and (path := self._augmenting_path(pattern)):
            reverse_arcs = [
                (supplier, source)
                for (_, source), (supplier, _) in zip(path, path[1:], strict=False)
            ]
            sink = path[-1][1]
            amount = min(
                supply,
                self.missing[sink],
                *(self.flows[source][supplier] for supplier, source in reverse_arcs),
            )
            for supplier, source in path:
                self.flows[source][supplier] += amount
            for supplier, source in reverse_arcs:
                self.flows[source][supplier] -= amount
            self.missing[sink] -= amount
            supply -= amount
        return not supply


def _step_capacity(step: int, capacity: int) -> int:
    """Return a pattern's token supply at one cost step. The steps of an epoch sum to ``capacity``."""
    return (
        capacity * (step + 1) // COST_STEPS_PER_EPOCH
        - capacity * step // COST_STEPS_PER_EPOCH
    )


def min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of tokens each pattern supplies to each of its sources in a min-cost max-flow.

    Each pattern has one incoming arc per cost step, and only these arcs have a cost. The shortest augmenting path
    therefore starts with the cheapest arc that can still reach a quota, so arcs are saturated in order of cost.
    """
    network, active_patterns = _ResidualNetwork(quotas), list(capacities)
    for step in range(max_epochs * COST_STEPS_PER_EPOCH):
        arcs = {
            pattern: _step_capacity(step, capacities[pattern])
            for pattern in active_patterns
        }
        active_patterns = [
            pattern for pattern, supply in arcs.items() if network.push(pattern, supply)
        ]
    return {
        pattern: {source: network.flows[source][pattern] for source in pattern}
        for pattern in capacities
    }


def _with_exclusive_prefix_sum(
    df: DataFrame, value: Column, group_col: str, *order_cols: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group, ordered by ``slice`` and ``order_cols``.

    Slices are summed separately, so a window partition holds either the rows of one slice or one row per slice.
    """

    def exclusive_sum(amount: Column, window: WindowSpec) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    slice_totals = df.groupBy(group_col, "slice").agg(F.sum(value).alias("total"))
    slice_offset = exclusive_sum(
        F.col("total"), Window.partitionBy(group_col).orderBy("slice")
    )
    local_offset = exclusive_sum(
        value, Window.partitionBy(group_col, "slice").orderBy(*order_cols)
    )
    joined = df.join(
        slice_totals.select(group_col, "slice", slice_offset.alias("base")),
        [group_col, "slice"],
    )
    return joined.withColumn("before", F.col("base") + local_offset).drop(
        "base", "slice"
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add ``copy`` to number duplicate rows regardless of partitioning. Rows are counted, then expanded in blocks."""
    last_index = F.col("count") - 1
    block_starts = F.sequence(F.lit(0), last_index, F.lit(MAX_GROUP))
    blocks = (
        df.groupBy(*df.columns).count().withColumn("first", F.explode(block_starts))
    )
    # Blocks are small until exploded, so set an explicit partition count to stop AQE from coalescing them.
    repartitioned = blocks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key", "first"
    )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + MAX_GROUP - 1, last_index)
    )
    return repartitioned.select(*df.columns, F.explode(copy_numbers).alias("copy"))


def _rebalance_boundary_copies(loose: pa.Table) -> pa.Table:
    """Reassign a pattern's boundary copies (``loose``), aiming to preserve each segment's token count.

    Each segment greedily takes every copy that still fits, in offset order. It then takes the smallest remaining copy
    if that brings it closer to its target size.
    """
    starts, sizes, doc_offsets = (
        loose.sort_by("start")[name].to_numpy() for name in ("start", "size", "before")
    )
    segments = loose["stretches"][0].as_py()
    is_unassigned = np.ones(len(loose), bool)
    assignments = []
    in_extra_epoch = starts - doc_offsets >= segments[-1]["stop"]
    tolerance = TOLERANCE * segments[-1]["stop"]
    for segment in segments:
        budget, selected = (
            np.diff(
                np.clip([starts, starts + sizes], segment["start"], segment["stop"]),
                axis=0,
            ).sum(),
            [],
        )
        for index in np.flatnonzero(is_unassigned):
            if sizes[index] <= budget and (
                budget > tolerance or not in_extra_epoch[index]
            ):
                selected.append(index)
                budget -= sizes[index]
        is_unassigned[selected] = False
        if len(
            candidates := np.flatnonzero(
                is_unassigned
                & (sizes < 2 * budget)
                & ((budget > tolerance) | ~in_extra_epoch)
            )
        ):
            selected.append(candidates[sizes[candidates].argmin()])
            is_unassigned[selected] = False
        assignments += [
            {"route": loose["route"][0], "before": offset, "source": segment["source"]}
            for offset in doc_offsets[selected]
        ]
    return pa.Table.from_pylist(
        assignments,
        pa.schema({"route": pa.int32(), "before": pa.int64(), "source": pa.string()}),
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source token targets and the flows that supply them. Flows fall short only when sources compete for tokens."""

    targets: dict[Source, float]
    flows: dict[Pattern, dict[Source, int]]
    max_epochs: int


@dataclass(frozen=True)
class SourcePool:
    """The documents that a mix is sampled from.

    A null in a document's source list is treated as a regular source. Documents with a null or empty source list,
    or without a positive size, are never selected. Documents are never truncated. Duplicate rows and rows with a
    null id are counted individually. Ties are broken by source name and by the seed, so results are deterministic.
    Empty input gives an empty mix. Other columns are ignored, regardless of their names.

    members: key, pattern, size, copy; one row per input row
    capacities, counts, longest: the token count, document count and maximum document size of each pattern
    """

    members: DataFrame
    capacities: dict[Pattern, int]
    counts: dict[Pattern, int]
    longest: dict[Pattern, int]

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        sources: Column,
        size: Column,
        max_patterns: int = MAX_PATTERNS,
    ) -> "SourcePool":
        """Build a pool, where ``sources`` is each document's source list and ``size`` is its token count."""
        pattern = F.array_sort(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        )
        size = F.greatest(size.cast("long"), F.lit(0))
        doc_sizes = ensure_parallelism(documents).select(
            document_key(), pattern.alias("pattern"), size.alias("size")
        )
        members = store(_with_copy_numbers(doc_sizes))
        pattern_stats = members.groupBy("pattern").agg(
            F.sum("size"), F.count("*"), F.max("size")
        )
        totals = pattern_stats.orderBy("pattern").take(max_patterns + 1)
        if len(totals) > max_patterns:
            raise ValueError(
                f"more than {max_patterns} distinct sets of sources; raise max_patterns if that is meant"
            )
        return cls(
            members,
            *(
                {tuple(row.pattern): row[column] for row in totals}
                for column in (1, 2, 3)
            ),
        )

    def source_sizes(self) -> dict[Source, int]:
        """Return the token count per source, sorted by source name in code point order with null last."""
        sizes = Counter()
        for pattern, tokens in self.capacities.items():
            sizes.update(dict.fromkeys(pattern, tokens))
        return {
            source: sizes[source]
            for source in sorted(
                sizes, key=lambda source: (source is None, source or "")
            )
        }

    def plan(
        self,
        weights: Mapping[Source, float],
        budget: int | None = None,
        max_epochs: int = 3,
    ) -> MixPlan:
        """Allocate ``budget`` tokens (default: the pool's total), using each document at most ``max_epochs`` times."""
        if max_epochs < 1:
            raise ValueError("max_epochs must be positive")
        limits = {
            source: max_epochs * size for source, size in self.source_sizes().items()
        }
        targets = allocate_by_weight(
            sum(self.capacities.values()) if budget is None else budget, weights, limits
        )
        quotas = {source: round(target) for source, target in targets.items()}
        return MixPlan(
            targets, min_cost_flow(self.capacities, quotas, max_epochs), max_epochs
        )

    def select(self, plan: MixPlan, seed: int = 0) -> DataFrame:
        """Return doc_id, key, pattern, size and ``picks`` (the source of each selected copy) for each input row.

        A pattern's documents are concatenated in seeded order, once per epoch, and each flow gets a contiguous segment
        of that token sequence. A copy is assigned to the segment that contains it. Copies that cross or closely follow
        a segment's end are *boundary copies*: those that don't fit are skipped, and later ones backfill the gap.
        """
        with_offsets = store(
            self._placed(
                self.members.join(F.broadcast(self._routes(plan)), "pattern"), seed
            )
        )
        size = F.col("size")
        epochs = F.sequence(F.lit(0), F.lit(plan.max_epochs - 1))
        starts = F.filter(
            F.transform(
                epochs, lambda epoch: epoch * F.col("capacity") + F.col("before")
            ),
            lambda _: size > 0,
        )

        def is_near_boundary(start: Column) -> Column:
            return F.exists(
                "stretches",
                lambda seg: (seg.stop < start + size)
                & (start < seg.stop + F.col("reach")),
            )

        def find_segment(start: Column) -> Column:
            return F.filter(
                "stretches",
                lambda seg: (seg.start <= start)
                & (start < seg.stop)
                & ~is_near_boundary(start),
            )

        boundary_start = F.explode(F.filter(starts, is_near_boundary)).alias("start")
        boundary_copies = with_offsets.select(
            "route", "stretches", "before", "size", boundary_start
        )
        rebalanced = boundary_copies.groupBy("route").applyInArrow(
            _rebalance_boundary_copies, "route int, before long, source string"
        )
        backfill = store(
            rebalanced.groupBy("route", "before").agg(
                F.collect_list(F.struct("source")).alias("filling")
            )
        )
        interior_sources = F.flatten(F.transform(starts, find_segment))["source"]
        assigned_sources = F.array_sort(
            F.concat(interior_sources, F.coalesce("filling.source", F.array()))
        )
        # A zero-size document has the same offset as the next one. Null its join key so it gets no assignments.
        with_unique_offsets = with_offsets.withColumn(
            "before", F.when(size > 0, F.col("before"))
        )
        joined = with_unique_offsets.join(backfill, ["route", "before"], "left")
        return joined.select(
            "key.doc_id", "key", "pattern", "size", assigned_sources.alias("picks")
        )

    def _routes(self, plan: MixPlan) -> DataFrame:
        """Build the segment lookup table. It has one row per pattern, so at most ``max_patterns`` rows."""
        rows = []
        for route_id, (pattern, flows) in enumerate(plan.flows.items()):
            flow_ends = zip(flows.items(), accumulate(flows.values()), strict=True)
            segments = [
                {"source": name, "start": stop - flow, "stop": stop}
                for (name, flow), stop in flow_ends
                if flow
            ]
            capacity = self.capacities[pattern]
            count = self.counts[pattern]
            lookahead = (
                FILL_LONGEST * self.longest[pattern] + FILL_AVERAGE * capacity // count
            )
            rows.append(
                (
                    list(pattern),
                    route_id,
                    capacity,
                    math.isqrt(count),
                    lookahead,
                    segments,
                )
            )
        segments = "array<struct<source: string, start: long, stop: long>>"
        schema_ddl = f"pattern array<string>, route int, capacity long, slices long, reach long, stretches {segments}"
        return create_local_df(
            self.members.sparkSession, rows, StructType.fromDDL(schema_ddl)
        )

    @staticmethod
    def _placed(members: DataFrame, seed: int) -> DataFrame:
        """Add ``before``, each document's token offset within its pattern in seeded order.

        A pattern of n documents is split into √n separately summed slices, which limits windows to that size.
        """
        hashed = members.withColumn(
            "draw", F.xxhash64(F.lit(seed), "key", F.nullifzero("copy"))
        )
        sliced = hashed.withColumn("slice", F.pmod("draw", "slices"))
        return _with_exclusive_prefix_sum(
            sliced, F.col("size"), "pattern", "draw", "key", "size"
        )


def replicate_selected_documents(
    documents: DataFrame, selection: DataFrame
) -> DataFrame:
    """Return each document, with all its columns, once for every time ``SourcePool.select`` selected it.

    Copies are spread evenly over rows with the same id and text. A skewed key of n rows is salted into √n slices.
    """
    counts = selection.groupBy("key").agg(
        F.sum(F.size("picks")).alias("picks"), F.count("*").alias("rows")
    )
    counts = store(counts.filter(F.col("picks") > 0))
    is_skewed = F.col("rows") > MAX_GROUP
    row_index = (
        F.row_number().over(Window.partitionBy("key").orderBy("key")).cast("long") - 1
    )
    numbered = join_results(documents, counts.filter(~is_skewed)).withColumn(
        "before", row_index
    )
    if not counts.filter(is_skewed).isEmpty():
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.ceil(F.sqrt("rows"))
        )
        salted = store(
            join_results(documents, counts.filter(is_skewed)).withColumn("slice", salt)
        )
        numbered = numbered.unionByName(
            _with_exclusive_prefix_sum(salted, F.lit(1), "key", "slice")
        )
    copy_numbers = F.sequence(F.col("before") + 1, "picks", "rows")
    return (
        numbered.filter(F.col("before") < F.col("picks"))
        .select("row", F.explode(copy_numbers))
        .select("row.*")
    )

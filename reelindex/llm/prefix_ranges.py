"""Partition n-grams into lexicographic ranges of similar size, and shuffle transducers to those ranges.

Boundaries are full n-grams, so a language, word or word pair that dominates the corpus spans many ranges.
Each round splits a transducer into at most ``fan_out`` serialized payloads, which keeps payloads large regardless of
the range count. If there are more ranges than that, a payload covers a block of ranges and goes to any bucket in that
block, where it is merged with the other payloads and split again. This repeats until each block is a single range.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import floor_div
from reelindex.llm.corpus import store
from reelindex.llm.tasks import Columns, map_buckets
from reelindex.llm.transducer import CountTransducer
from reelindex.operators.ordering import number_rows

FAN_OUT = 256
SAMPLES_PER_RANGE = 64
PAYLOAD_SCHEMA = "bucket int, parcel binary"


def union_transducers(payloads: pa.ChunkedArray) -> CountTransducer | None:
    """Deserialize and merge a column of transducers. Return None if it has no non-null values."""
    transducers = [
        CountTransducer.from_bytes(payload.as_py()) for payload in payloads.drop_null()
    ]
    return CountTransducer.union(transducers) if transducers else None


@dataclass(frozen=True)
class _RangeSplitter:
    """Splits a transducer into blocks of ``block`` ranges, starting at range ``first`` out of ``count`` in total."""

    borders: list[pa.Array]
    first: int
    block: int
    count: int

    def __call__(self, transducer: CountTransducer, salt: int) -> Columns:
        buckets, payloads = [], []
        for block_index, shard in transducer.split(self.borders):
            start = self.first + block_index * self.block
            buckets.append(start + salt % min(self.block, self.count - start))
            payloads.append(shard.to_bytes())
        return [buckets, payloads]


def _by_word(ngrams: pa.ChunkedArray, depth: int) -> list[pa.Array]:
    return [
        pc.list_element(ngrams, position).combine_chunks() for position in range(depth)
    ]


def _merge_and_split_buckets(
    payloads: DataFrame, depth: int, block_size: int, n_ranges: int
) -> DataFrame:
    def merge_and_split(bucket: pa.Table) -> Columns:
        if not (transducer := union_transducers(bucket["parcel"])):
            return [[], []]
        boundaries = _by_word(pc.list_flatten(bucket["borders"]), depth)
        first_range = pc.max(bucket["first"]).as_py()
        return _RangeSplitter(boundaries, first_range, block_size, n_ranges)(
            transducer, bucket["bucket"][0].as_py()
        )

    return map_buckets(payloads, n_ranges, merge_and_split, PAYLOAD_SCHEMA)


@dataclass(frozen=True)
class PrefixRanges:
    """A partitioning of n-grams into ``count`` ranges.

    ``borders`` holds the exclusive lower bound (``gram``) of every ``range`` except the first.
    """

    borders: DataFrame
    count: int
    depth: int
    fan_out: int

    @classmethod
    def of(
        cls, sample: DataFrame, depth: int, fan_out: int = FAN_OUT
    ) -> "PrefixRanges":
        """Build ranges of ``SAMPLES_PER_RANGE`` distinct ``gram`` values, each a list of ``depth`` byte strings."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        numbered = number_rows(store(sample.select("gram").distinct()), ["gram"])
        split_points = numbered.filter(F.col("position") % SAMPLES_PER_RANGE == 0)
        boundaries = store(
            split_points.select(
                floor_div(F.col("position"), SAMPLES_PER_RANGE).alias("range"), "gram"
            )
        )
        return cls(boundaries, boundaries.count() + 1, depth, fan_out)

    def cutter(self) -> Callable[[CountTransducer, int], Columns]:
        """Return a callable that tasks use to split a transducer into ``PAYLOAD_SCHEMA`` rows.

        It holds fewer than ``fan_out`` boundaries. Its second argument is a salt that spreads payloads from different
        tasks across the buckets of a block. The salt must be stable across task retries.
        """
        block_size = self._blocks()[0]
        ngrams = (
            self.borders.filter(F.col("range") % block_size == 0)
            .toArrow()
            .sort_by("range")["gram"]
        )
        return _RangeSplitter(_by_word(ngrams, self.depth), 0, block_size, self.count)

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle and split the payloads from ``cutter`` until each covers one range, identified by its ``bucket``."""
        for block_size in self._blocks()[1:]:
            with_boundaries = payloads.unionByName(
                self._inner_borders(block_size), allowMissingColumns=True
            )
            payloads = _merge_and_split_buckets(
                with_boundaries, self.depth, block_size, self.count
            )
        return payloads

    def _blocks(self) -> list[int]:
        """Return the number of ranges a payload covers after each round of splitting."""
        block_sizes = [1]
        while block_sizes[0] * self.fan_out < self.count:
            block_sizes.insert(0, block_sizes[0] * self.fan_out)
        return block_sizes

    def _inner_borders(self, block_size: int) -> DataFrame:
        """Return, per bucket, the ``first`` range of its payloads and the ``borders`` that split them into blocks."""
        parent_size = block_size * self.fan_out
        range_id = F.col("range")
        inner_boundaries = self.borders.filter(
            (range_id % block_size == 0) & (range_id % parent_size != 0)
        )
        boundaries_by_parent = inner_boundaries.groupBy(
            (range_id - range_id % parent_size).alias("first")
        ).agg(F.sort_array(F.collect_list("gram")).alias("borders"))
        n_parents = math.ceil(self.count / parent_size)
        parent_starts = self.borders.sparkSession.range(
            0, self.count, parent_size, min(n_parents, self.fan_out)
        ).toDF("first")
        buckets = F.sequence(
            "first", F.least(F.col("first") + parent_size, F.lit(self.count)) - 1
        ).cast("array<int>")
        return parent_starts.join(boundaries_by_parent, "first", "left").withColumn(
            "bucket", F.explode(buckets)
        )

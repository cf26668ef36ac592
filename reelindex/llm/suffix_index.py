"""An incremental corpus index built from a logarithmic number of sparse suffix arrays.

Each new batch of documents gets its own suffix array, which is merge-scanned against the existing levels for long
matches. Levels with the same number of batches are then merged, as in a binary counter, so n batches need at most
log n levels and each suffix is rewritten log n times (Bentley and Saxe, "Decomposable Searching Problems", 1980).

The arrays are sparse. Every window of ``min_match`` bytes selects one position, its minimiser, based only on content,
and only suffixes at those positions are indexed. Equal windows select equal suffixes, so no match is lost (Grabowski
and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).

A level is a bucketed table sorted lexicographically by *head*, the fixed-length prefix of a suffix. This lets Spark
scan and merge two levels using a sort-merge join with no shuffle.
"""

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.folders import Folder
from reelindex.llm.arrays import GOLDEN_GAMMA, run_offsets, window_minima
from reelindex.llm.corpus import select_id_and_text, store, storing
from reelindex.llm.tasks import Columns, map_texts
from reelindex.llm.texts import Texts
from reelindex.operators.ordering import union_all

# The document and start offset of a suffix, and the first and last windows that select it.
LOCATION = ("doc_id", "anchor", "first_window", "last_window")
_LEVEL_COLUMNS = "head binary, occurrences long, doc_id long, anchor int, first_window int, last_window int"
_WINDOWS_PER_PASS = 2**15
_LOW_BITS = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Sampling:
    """Settings for finding matches of ``min_match`` bytes among suffixes sorted by their first ``head_bytes`` bytes."""

    min_match: int = 256
    head_bytes: int = 32

    def __post_init__(self):
        if not 8 <= self.head_bytes <= self.min_match:
            raise ValueError("head_bytes must be from 8 to min_match")

    @property
    def max_lead(self) -> int:
        """The maximum offset of a suffix within a window that keeps its head inside the window."""
        return self.min_match - self.head_bytes


def _select_minimisers(
    texts: Texts, sampling: Sampling
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's minimiser positions and the offsets of the runs of windows that select each one.

    A window selects the position whose next eight bytes have the smallest hash, with ties going to the leftmost.
    Windows that cross a text boundary are not filtered out here.
    """
    n_windows = max(0, int(texts.offsets[-1]) - sampling.min_match + 1)
    anchors = [np.empty(0, np.int64)]
    first_windows = [np.empty(0, np.int64)]
    for start in range(0, n_windows, _WINDOWS_PER_PASS):
        stop = min(start + _WINDOWS_PER_PASS, n_windows) + sampling.max_lead
        ranks = (texts.lanes[start:stop] * GOLDEN_GAMMA) & ~_LOW_BITS | np.arange(
            start, stop, dtype=np.uint64
        )
        minimisers = window_minima(ranks, sampling.max_lead + 1)
        boundaries = run_offsets(minimisers)[:-1]
        anchors.append((minimisers[boundaries] & _LOW_BITS).view(np.int64))
        first_windows.append(start + boundaries)
    anchors = np.concatenate(anchors)
    first_windows = np.concatenate([*first_windows, [n_windows]])
    boundaries = run_offsets(anchors)
    return anchors[boundaries[:-1]], first_windows[boundaries]


def sampled_suffixes(documents: DataFrame, sampling: Sampling) -> DataFrame:
    """Return the ``head`` and ``LOCATION`` of every suffix at a minimiser, skipping documents with a null id."""

    def sample_batch(texts: Texts, batch: pa.RecordBatch) -> Columns:
        anchors, window_offsets = _select_minimisers(texts, sampling)
        text_idx = np.searchsorted(texts.offsets, anchors, side="right") - 1
        first = np.maximum(window_offsets[:-1], texts.offsets[text_idx])
        last = np.minimum(
            window_offsets[1:] - 1, texts.offsets[text_idx + 1] - sampling.min_match
        )
        text_idx, anchors, first, last = (
            column[first <= last] for column in (text_idx, anchors, first, last)
        )
        positions = [
            column - texts.offsets[text_idx] for column in (anchors, first, last)
        ]
        return [
            texts.slices(anchors, anchors + sampling.head_bytes),
            batch["doc_id"].to_numpy()[text_idx],
            *positions,
        ]

    output_ddl = (
        "head binary, doc_id long, anchor int, first_window int, last_window int"
    )
    return map_texts(
        select_id_and_text(documents).dropna(subset="doc_id"), sample_batch, output_ddl
    )


@dataclass(frozen=True)
class Level:
    """The suffix array for one or more batches, stored in a subfolder of the index.

    Suffixes with equal heads share one entry, so frequent passages take no extra space. An entry's location is only
    valid while it has a single occurrence; otherwise all of its occurrences have already been reported as matches.
    """

    name: str
    batches: int


class SuffixIndex:
    """A suffix index stored in ``path``, a folder shared by all executors. Concurrent writers are not supported.

    An existing index is reopened with its original ``shards`` and ``sampling``. A batch is committed by publishing a
    manifest after its tables are written, so a failed batch is safe to retry. Levels written by this instance are
    deleted once they are merged; levels from earlier writers are left in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shards: int,
        sampling: Sampling | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.shards = shards
        self.sampling = sampling or Sampling()
        self.levels = []
        self._own_levels: set[Level] = set()
        if manifest_file := self._folder.last_match("manifest-*.json"):
            manifest = json.loads(self._folder.read_text(manifest_file))
            self.shards = manifest["shards"]
            self.sampling = Sampling(**manifest["sampling"])
            self.levels = [Level(**level) for level in manifest["levels"]]

    @property
    def batches(self) -> int:
        return sum(level.batches for level in self.levels)

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch. Return the ``LOCATION`` of every suffix, new or old, that now shares its head with another.

        Suffixes already returned for an earlier batch may be omitted.
        """
        return self.add_suffixes(store(sampled_suffixes(documents, self.sampling)))

    def add_suffixes(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch like ``add``, given its materialized ``sampled_suffixes``."""
        location_columns = [F.min(name).alias(name) for name in LOCATION]
        new_level = self._write(
            suffixes.groupBy("head").agg(
                F.count("*").alias("occurrences"), *location_columns
            ),
            batches=1,
        )

        duplicate_heads = (
            self._entries(new_level)
            .filter(F.col("occurrences") > 1)
            .select(F.xxhash64("head").alias("head_hash"))
        )
        batch_matches = suffixes.join(
            duplicate_heads, F.xxhash64("head") == F.col("head_hash"), "left_semi"
        ).select(*LOCATION)
        matches = store(
            union_all(
                [
                    batch_matches,
                    *(self._merge_scan(new_level, level) for level in self.levels),
                ]
            )
        )

        levels = list(self.levels)
        while levels and levels[-1].batches == new_level.batches:
            new_level = self._merge(levels.pop(), new_level)
        self._commit([*levels, new_level])
        return matches

    def _merge_scan(self, new: Level, old: Level) -> DataFrame:
        """Return the locations of suffixes whose head is unique in one level and also occurs in the other."""
        entry = F.struct("occurrences", *LOCATION)
        sides = [
            self._entries(level).select("head", entry.alias(side))
            for side, level in (("new", new), ("old", old))
        ]
        matched = (
            sides[0]
            .join(sides[1].hint("merge"), "head")
            .select(F.inline(F.array("new", "old")))
        )
        return matched.filter(F.col("occurrences") == 1).select(*LOCATION)

    def _merge(self, old: Level, new: Level) -> Level:
        joined = (
            self._entries(old)
            .alias("old")
            .join(self._entries(new).alias("new").hint("merge"), "head", "full")
        )
        occurrences = F.zeroifnull("old.occurrences") + F.zeroifnull("new.occurrences")
        location_columns = [
            F.coalesce(f"old.{name}", f"new.{name}").alias(name) for name in LOCATION
        ]
        return self._write(
            joined.select("head", occurrences.alias("occurrences"), *location_columns),
            old.batches + new.batches,
        )

    def _path(self, level: Level) -> str:
        return f"{self._folder.path}/{level.name}"

    def _table(self, level: Level) -> str:
        return f"suffix_level_{hashlib.sha256(self._path(level).encode()).hexdigest()[:32]}"

    def _write(self, entries: DataFrame, batches: int) -> Level:
        level = Level(f"level-{batches}-{uuid.uuid4().hex}", batches)
        # Merge output already has one partition per shard, so only a new batch needs repartitioning.
        partitioned = (
            entries.repartition(self.shards, "head") if batches == 1 else entries
        )
        with storing(self._spark):
            writer = partitioned.write.bucketBy(self.shards, "head").sortBy("head")
            writer.saveAsTable(self._table(level), "parquet", path=self._path(level))
        self._spark.sql(f"DROP TABLE {self._table(level)}")
        self._own_levels.add(level)
        return level

    def _entries(self, level: Level) -> DataFrame:
        """Read a level through a short-lived external table, as Spark only gets bucketing metadata from the catalog."""
        table = self._table(level)
        bucket_spec = f"CLUSTERED BY (head) SORTED BY (head) INTO {self.shards} BUCKETS"
        create_sql = f"CREATE TABLE {table} ({_LEVEL_COLUMNS}) USING parquet {bucket_spec} LOCATION {{path}}"
        self._spark.sql(create_sql, path=self._path(level))
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _commit(self, levels: list[Level]) -> None:
        manifest = {
            "shards": self.shards,
            "sampling": asdict(self.sampling),
            "levels": list(map(asdict, levels)),
        }
        n_batches = sum(level.batches for level in levels)
        self._folder.publish_text(
            f"manifest-{n_batches:010d}.json", json.dumps(manifest)
        )
        self.levels = levels
        for level in self._own_levels - set(levels):
            self._folder.remove(level.name)
        self._own_levels &= set(levels)

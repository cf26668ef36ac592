"""Exact self-join of documents on the Jaccard similarity of their word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments. Each document is stored
as one segment per fragment. A pair's overlap is computed per fragment and then summed, so the join never needs to
colocate two texts or two full sets (Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics", 2017).

Five optimizations reduce the cost without losing any *link* (a pair that meets the similarity threshold):

1. Documents with too many unshared shingles are pruned.
2. Documents with identical sets are deduplicated into one *node*.
3. Shingles that occur in exactly the same nodes are merged into one weighted *token*.
4. A pair is only verified if it shares a token early enough in the order that enough shingles remain in both nodes
   (the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
5. A pair is pruned if the nodes' *signatures*, the parities of their shingle counts in 1,024 hash buckets, differ in
   more bits than linked sets can differ in shingles (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelindex.llm.arrays import (
    to_list_array,
    group_sums,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    run_offsets,
    window_hashes,
)
from reelindex.llm.components import connected_components
from reelindex.llm.corpus import (
    document_key,
    select_id_and_text,
    store,
    total_text_bytes,
    join_results,
)
from reelindex.llm.tasks import (
    Columns,
    bucket_count,
    pack_by_bucket,
    map_buckets,
    map_texts,
    unpack_bucket_column,
)
from reelindex.llm.texts import Texts
from reelindex.runtime import ensure_parallelism

# Fraction of the hash range to scan, as a multiple of the fraction of unshared shingles a linked document can have.
_PREFILTER_MARGIN = 1.5
# A (shingle, owner) posting takes 16 bytes, and a word about 6.
_POSTING_BYTES_PER_TEXT_BYTE = 16 / 6
_MULTIPLE_OWNERS = 0
_SIGNATURE_WORDS = 16
# Nodes sharing a token are salted into tiles of about this size, so no single task gets all of the token's pairs.
TILE = 256


def _hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle, including duplicates. Short texts are padded to one shingle."""
    texts = texts.lower()
    words = texts.words()
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = counts_to_offsets(padded_lengths)[:-1]
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[ranges(starts, words.counts)] = texts.hashes(words)
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    return (
        counts_to_group_ids(shingle_counts),
        window_hashes(padded_hashes, width)[ranges(starts, shingle_counts)],
    )


def _count_unshared_shingles(
    documents: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return (owner, lone), where ``lone`` is a lower bound on the number of shingles unique to the document."""
    sample_fraction = min(1.0, _PREFILTER_MARGIN * (100 - percent) / 100)
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    num_buckets = bucket_count(
        documents.sparkSession,
        sample_fraction * _POSTING_BYTES_PER_TEXT_BYTE * total_text_bytes(documents),
    )

    def emit_postings(texts: Texts, batch: pa.RecordBatch) -> Columns:
        text_ids, shingles = _hash_shingles(texts, width)
        sample_idx = np.flatnonzero(shingles <= max_hash)
        sample_idx = sample_idx[np.argsort(shingles[sample_idx])]
        run_starts = run_offsets(shingles[sample_idx])[:-1]
        # Emit each shingle once per batch so that very common shingles don't skew their buckets.
        first = np.minimum.reduceat(sample_idx, run_starts)
        last = np.maximum.reduceat(sample_idx, run_starts)
        owners = batch["owner"].to_numpy()[text_ids]
        owners[first[text_ids[first] != text_ids[last]]] = _MULTIPLE_OWNERS
        first.sort()
        return pack_by_bucket(
            shingles[first] % num_buckets, shingles[first].view(np.int64), owners[first]
        )

    def count_unshared(bucket: pa.Table) -> Columns:
        shingles = unpack_bucket_column(bucket, "shingles")
        owners = unpack_bucket_column(bucket, "owners")
        order = np.argsort(shingles)
        runs = run_offsets(shingles[order])
        owners = owners[order[runs[:-1][np.diff(runs) == 1]]]
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pack_by_bucket(owners % num_buckets, owners, counts)

    def sum_counts(bucket: pa.Table) -> Columns:
        owners, owner_idx = np.unique(
            unpack_bucket_column(bucket, "owners"), return_inverse=True
        )
        return [
            owners,
            np.bincount(owner_idx, unpack_bucket_column(bucket, "counts")).astype(
                np.int64
            ),
        ]

    postings = map_texts(
        ensure_parallelism(documents),
        emit_postings,
        "bucket int, shingles array<long>, owners array<long>",
    )
    partial_counts = map_buckets(
        postings,
        num_buckets,
        count_unshared,
        "bucket int, owners array<long>, counts array<int>",
    )
    return store(
        map_buckets(partial_counts, num_buckets, sum_counts, "owner long, lone long")
    )


def _compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return each set's bitmap signature as a list of 64-bit words, or an empty list for an empty set."""
    words = np.zeros(_SIGNATURE_WORDS * np.count_nonzero(sizes), np.uint64)
    word_idx = _SIGNATURE_WORDS * counts_to_group_ids(sizes[sizes > 0]) + (
        shingles // 64 % _SIGNATURE_WORDS
    ).view(np.int64)
    np.bitwise_xor.at(words, word_idx, np.uint64(1) << shingles % 64)
    return to_list_array(
        words.view(np.int64), counts_to_offsets(_SIGNATURE_WORDS * (sizes > 0))
    )


def _build_shingle_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Return (row, key, size, fingerprint, shingles, signature) per input row. Pruned rows have empty ``shingles``."""

    def build_sets(texts: Texts, batch: pa.RecordBatch) -> Columns:
        text_ids, shingles = _hash_shingles(texts, width)
        for start, stop in pairwise(run_offsets(text_ids).tolist()):
            shingles[start:stop].sort()
        distinct_idx = run_offsets(text_ids, shingles)[:-1]
        sizes = np.bincount(text_ids[distinct_idx], minlength=len(texts))
        is_candidate = (sizes > 0) & (
            100 * (sizes - batch["lone"].fill_null(0).to_numpy()) >= percent * sizes
        )
        hashes = shingles[distinct_idx[is_candidate[text_ids[distinct_idx]]]]
        offsets = counts_to_offsets(sizes * is_candidate)
        checksums = [
            group_sums(values, offsets).view(np.int64)
            for values in (hashes, mix64(hashes))
        ]
        fingerprints = pa.StructArray.from_arrays(
            checksums, ["low", "high"], mask=pa.array(~is_candidate)
        )
        return [
            sizes,
            fingerprints,
            to_list_array(hashes.view(np.int64), offsets),
            _compute_signatures(hashes, sizes * is_candidate),
        ]

    documents = select_id_and_text(documents, document_key()).select(
        "key", F.xxhash64("key").alias("owner"), "text"
    )
    docs_with_counts = documents.join(
        _count_unshared_shingles(documents, width, percent), "owner", "left"
    )
    output_schema = "size long, fingerprint struct<low: long, high: long>, shingles array<long>, signature array<long>"
    shingle_sets = map_texts(docs_with_counts, build_sets, output_schema, keep=["key"])
    # Hashing a long is collision-free and gives the random id order that ``connected_components`` expects.
    return store(
        shingle_sets.withColumn("row", F.xxhash64(F.monotonically_increasing_id()))
    )


def _build_segments(nodes: DataFrame, percent: int) -> DataFrame:
    """Vertically partition each node's shared shingles into (node, size, fragment, weights, prefix) rows.

    The global order is by frequency, then token, and a new fragment starts each time the frequency doubles.
    ``weights`` maps a segment's tokens to their shingle counts. ``prefix`` lists the tokens that could be the first
    one shared with a linked node, each with ``rest``, the number of the node's shingles from that token onward.
    """
    postings = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.bit_xor(F.xxhash64("node")).alias("token")
    )
    shared_postings = postings.join(
        store(shingle_stats.filter(F.col("frequency") > 1)), "shingle"
    )
    tokens = shared_postings.groupBy("node", "size", "token", "frequency").agg(
        F.count("*").alias("weight")
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    tokens = tokens.withColumns(
        {
            "rest": F.sum("weight").over(suffix_window),
            "fragment": F.floor(F.log2("frequency")),
        }
    )
    in_prefix = 100 * F.col("rest") >= percent * F.col("size")
    return store(
        tokens.groupBy("node", "size", "fragment").agg(
            F.map_from_entries(F.collect_list(F.struct("token", "weight"))).alias(
                "weights"
            ),
            F.collect_list(F.when(in_prefix, F.struct("token", "rest"))).alias(
                "prefix"
            ),
        )
    )


def _rename_as_other(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except ``join_keys`` with ``other_``, for the second member of a pair."""
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _tile_count(num_nodes: Column) -> Column:
    return F.ceil(num_nodes / TILE).alias("tiles")


def _tile_id(node_col: str, num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64(node_col), num_tiles)


def _explode_tiles(num_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_tiles - 1))


def _merge_connected_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``label`` to rows whose labels are connected by ``edges``, a DataFrame of label pairs."""
    label_mapping = connected_components(edges).toDF("label", "merged")
    return (
        df.join(label_mapping, "label", "left")
        .withColumn("label", F.coalesce("merged", "label"))
        .drop("merged")
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width yields a single
    shingle of all its words. Null, empty and blank texts have no shingles and no links. Long texts are not truncated.
    The threshold is inclusive. Each row is compared using its own text, including duplicate rows and rows with a
    null or non-unique id. Empty input gives empty results.
    Other columns are ignored, regardless of name.

    members: (key, row, size, node) per input row. ``node`` is the representative ``row`` among rows with the same set.
    segments: the shared shingles of each node in each fragment of the global order.
    signatures: (node, signature).
    """

    members: DataFrame
    segments: DataFrame
    signatures: DataFrame
    percent: int

    @classmethod
    def of(
        cls, documents: DataFrame, width: int = 5, percent: int = 80
    ) -> "JaccardJoin":
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        shingle_sets = _build_shingle_sets(documents, width, percent)
        nodes = store(
            shingle_sets.dropna(subset="fingerprint")
            .groupBy("fingerprint")
            .agg(F.min("row").alias("node"))
        )
        members = shingle_sets.join(nodes, "fingerprint").select(
            "key", "row", "size", "node"
        )
        singletons = shingle_sets.filter(F.isnull("fingerprint")).select(
            "key", "row", "size", F.col("row").alias("node")
        )
        distinct_sets = shingle_sets.withColumnRenamed("row", "node").join(
            nodes, "node", "left_semi"
        )
        signatures = distinct_sets.select("node", "signature")
        return cls(
            members.union(singletons),
            _build_segments(distinct_sets, percent),
            signatures,
            percent,
        )

    def links(self) -> DataFrame:
        """Return (doc_id, other_doc_id, overlap, jaccard) for every link between distinct shingle sets.

        Each set is identified by the smallest id among its documents; see ``copies``. The output is quadratic in
        the size of a near-duplicate cluster, which ``components`` avoids.
        """
        prefixes = self._prefixes().withColumn("label", F.col("node"))
        set_ids = self._node_names()
        verified_pairs = self._verify(self._feasible_pairs(prefixes, prefixes)).join(
            set_ids, "node"
        )
        return verified_pairs.join(_rename_as_other(set_ids), "other_node").select(
            F.least("name", "other_name").alias("doc_id"),
            F.greatest("name", "other_name").alias("other_doc_id"),
            "overlap",
            (
                F.col("overlap")
                / (F.col("size") + F.col("other_size") - F.col("overlap"))
            ).alias("jaccard"),
        )

    def copies(self) -> DataFrame:
        """Return each input row's doc_id and set_id, the smallest id among documents with the same non-empty set."""
        return self.members.join(self._node_names(), "node").select(
            "key.doc_id", F.col("name").alias("set_id")
        )

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id, component_size, is_first and key for each input row.

        ``component_id`` is the smallest id in the connected component; ``is_first`` marks exactly one row with that id.
        """
        labelled = self.members.join(self._labels(), "node", "left")
        labelled = store(
            labelled.select(
                "key", "row", "size", F.coalesce("label", "node").alias("label")
            )
        )
        component_stats = labelled.groupBy("label").agg(
            F.min("key.doc_id").alias("component_id"),
            F.count("*").alias("component_size"),
            F.min_by("row", F.struct(F.isnull("key.doc_id"), "key", "row")).alias(
                "first_row"
            ),
        )
        return labelled.join(store(component_stats), "label").select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            "component_id",
            "component_size",
            (F.col("row") == F.col("first_row")).alias("is_first"),
            "key",
        )

    def _node_names(self) -> DataFrame:
        return store(
            self.members.groupBy("node").agg(F.min("key.doc_id").alias("name"))
        )

    def _suffices(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for sets of ``size`` and ``other_size``."""
        return (100 + self.percent) * overlap >= self.percent * (
            F.col("size") + F.col("other_size")
        )

    def _prefixes(self) -> DataFrame:
        return self.segments.select("node", "size", F.inline("prefix"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of each (node, other_node) pair and keep the pairs that meet the threshold."""
        segments = self.segments.drop("prefix")
        pairs = pairs.select(
            F.least("node", "other_node"), F.greatest("node", "other_node")
        ).toDF("node", "other_node")
        segment_pairs = (
            pairs.distinct()
            .join(segments, "node")
            .join(_rename_as_other(segments, "fragment"), ["other_node", "fragment"])
        )
        shared_weights = F.map_zip_with(
            "weights",
            "other_weights",
            lambda _, a, b: F.least(F.zeroifnull(a), F.zeroifnull(b)),
        )
        partial_overlap = F.aggregate(
            F.map_values(shared_weights),
            F.lit(0).cast("long"),
            lambda acc, weight: acc + weight,
        )
        overlaps = segment_pairs.groupBy(
            "node", "other_node", "size", "other_size"
        ).agg(F.sum(partial_overlap).alias("overlap"))
        return overlaps.filter(self._suffices(F.col("overlap")))

    def _feasible_pairs(self, probes: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return candidate (probe, prefix entry) pairs that share a token, have different labels and pass all filters.

        Each probe is replicated to every tile of its compatible nodes, so a task's work is proportional to its input.
        The signature filter is applied as pairs are generated, before they are shuffled.
        """
        shape_keys = ["token", "other_size", "other_rest"]
        num_tiles = F.col("other_tiles")
        matched_shapes = store(self._fitting_shapes(probes, prefixes))
        targets = _rename_as_other(prefixes, "token").join(
            matched_shapes.select(*shape_keys, num_tiles).distinct(), shape_keys
        )
        salted_targets = targets.join(
            _rename_as_other(self.signatures), "other_node"
        ).withColumn("tile", _tile_id("other_node", num_tiles))
        replicated_probes = matched_shapes.join(self.signatures, "node").withColumn(
            "tile", _explode_tiles(num_tiles)
        )
        xor_words = [
            F.col("signature")[i].bitwiseXOR(F.col("other_signature")[i])
            for i in range(_SIGNATURE_WORDS)
        ]
        max_overlap = F.shiftright(
            F.col("size") + F.col("other_size") - sum(map(F.bit_count, xor_words)), 1
        )
        pairs = replicated_probes.join(salted_targets, [*shape_keys, "tile"]).filter(
            F.col("label") != F.col("other_label")
        )
        return pairs.filter(self._suffices(max_overlap)).select("node", "other_node")

    def _fitting_shapes(self, probes: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Join each probe to its token's shapes, the distinct (size, rest) values, that pass the position filter.

        This avoids generating or comparing pairs for boilerplate shared by many unrelated documents.
        """
        shapes = prefixes.groupBy("token", "size", "rest").agg(
            F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                "only_label"
            ),
            _tile_count(F.count("*")),
        )
        hot_tokens = store(
            probes.groupBy("token")
            .agg(_tile_count(F.count("*")))
            .filter(F.col("tiles") > 1)
        )
        num_tiles = F.ifnull("tiles", F.lit(1))
        salted_probes = probes.join(hot_tokens, "token", "left").withColumn(
            "tile", _tile_id("node", num_tiles)
        )
        replicated_shapes = (
            _rename_as_other(shapes, "token")
            .join(hot_tokens, "token", "left")
            .withColumn("tile", _explode_tiles(num_tiles))
        )
        return (
            salted_probes.join(replicated_shapes, ["token", "tile"])
            .drop("tile", "tiles")
            .filter(
                self._suffices(F.least("rest", "other_rest"))
                & ~F.col("label").eqNullSafe(F.col("other_only_label"))
            )
        )

    def _labels(self) -> DataFrame:
        """Return (node, label) for nodes that may have a link, with one label per connected component.

        For each token, every node is first compared with a leader: the node with the smallest fraction of its shingles
        before that token. This connects most of a near-duplicate cluster in linear time. Of the remaining candidate
        pairs, only those not yet connected can change a component, and all of those are verified.
        """
        prefixes = self._prefixes()
        leader = F.max_by(
            F.struct("node", "size", "rest"),
            F.struct(F.col("rest") / F.col("size"), "node"),
        )
        leaders = store(
            prefixes.groupBy("token")
            .agg(leader.alias("leader"))
            .select("token", "leader.*")
        )
        followers = prefixes.join(_rename_as_other(leaders, "token"), "token").filter(
            F.col("node") != F.col("other_node")
        )
        leader_links = self._verify(
            followers.filter(self._suffices(F.least("rest", "other_rest")))
        )
        initial_labels = prefixes.select(
            "node", F.col("node").alias("label")
        ).distinct()
        labels = store(
            _merge_connected_labels(
                initial_labels, leader_links.select("node", "other_node")
            )
        )

        follower_prefixes = store(
            followers.select(*prefixes.columns).join(labels, "node")
        )
        counts_by_token = (
            follower_prefixes.groupBy("token", "label").count().groupBy("token")
        )
        majority_labels = counts_by_token.agg(
            F.max_by("label", "count").alias("majority"), F.count("*").alias("labels")
        )
        mixed_label_prefixes = follower_prefixes.join(
            store(majority_labels.filter(F.col("labels") > 1)), "token"
        )
        # Any pair with different labels has at least one node without the majority label.
        minority_prefixes = mixed_label_prefixes.filter(
            F.col("label") != F.col("majority")
        )
        cross_links = self._verify(
            self._feasible_pairs(minority_prefixes, follower_prefixes)
        )
        cross_links = cross_links.join(labels, "node").join(
            _rename_as_other(labels), "other_node"
        )
        return _merge_connected_labels(
            labels, cross_links.select("label", "other_label")
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster, preserving all columns.

    Duplicate rows are reduced to one copy. Documents without words have no links, so each of them is kept.
    """
    canonical_keys = (
        JaccardJoin.of(documents, width, percent)
        .components()
        .filter("is_first")
        .select("key")
    )
    canonical_docs = join_results(documents, canonical_keys, "left_semi")
    ranked = canonical_docs.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return ranked.filter(F.col("copy") == 1).select("row.*")

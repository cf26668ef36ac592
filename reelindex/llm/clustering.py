"""Lloyd's k-means, using integer vectors so that results are deterministic across Spark clusters and partitionings.

Each vector is materialized once with its apex, its projection over a simplex of pivots. Each iteration uses the apexes
to prune centroids whose lower distance bound exceeds another's upper bound, and computes exact distances only for the
rest. Vectors are never shuffled: each task emits one partial sum per cluster, so skewed cluster sizes are harmless.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.llm.arrays import to_list_array
from reelindex.llm.corpus import store
from reelindex.llm.simplex import Simplex, exact, squared_distances
from reelindex.llm.tasks import to_batch
from reelindex.runtime import create_local_df, ensure_parallelism

PIVOTS = 16
# Maximum number of vectors sampled for pivot selection. Pivots affect performance only, never the result.
PIVOT_SAMPLE = 4096
_CELLS_PER_PASS = 2**18
_WIDE_DECIMAL = "decimal(38, 0)"


def quantize(embeddings: DataFrame, dimensions: int, scale: int = 1024) -> DataFrame:
    """Quantize each valid ``embedding`` element-wise as floor(scale * x) and return (vec_id, vector).

    Embeddings that are null, have the wrong length, or contain a null or non-finite value are dropped. Values are
    clamped to the 64-bit range. Other columns are ignored, regardless of their names.
    """
    values = F.col("embedding").cast("array<double>")
    is_valid = (F.size(values) == dimensions) & F.forall(
        values, lambda value: F.abs(value) < float("inf")
    )
    vector = F.transform(values, lambda value: F.floor(value * scale))
    return (
        ensure_parallelism(embeddings.select("vec_id", "embedding"))
        .where(is_valid)
        .select(F.col("vec_id").cast("long"), vector.alias("vector"))
    )


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    output_ddl = "vec_id long, vector array<long>, apex array<double>"
    schema = _arrow_schema(output_ddl)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield to_batch(
                [
                    *batch.columns,
                    _matrix_to_lists(simplex.apexes(_lists_to_matrix(batch["vector"]))),
                ],
                schema,
            )

    return vectors.mapInArrow(project, output_ddl)


@dataclass(frozen=True)
class _AssignedBatch:
    """A record batch with each row's vector, cluster assignment and number of exact centroid comparisons."""

    batch: pa.RecordBatch
    vectors: np.ndarray
    clusters: np.ndarray
    compared: np.ndarray


def _assign_to_centroids(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex
) -> Iterator[_AssignedBatch]:
    centroid_apexes = simplex.apexes(centroids)
    rows_per_pass = max(1, _CELLS_PER_PASS // max(centroids.shape))
    chunks = (
        batch.slice(start, rows_per_pass)
        for batch in batches
        for start in range(0, len(batch), rows_per_pass)
    )
    for batch in chunks:
        vectors, exact_centroids = exact(_lists_to_matrix(batch["vector"]), centroids)
        lower, upper = simplex.bounds(_lists_to_matrix(batch["apex"]), centroid_apexes)
        is_candidate = lower <= upper.min(axis=1, keepdims=True)
        clusters = is_candidate.argmax(axis=1)
        min_distances = np.zeros(len(vectors), vectors.dtype)
        needs_comparison = is_candidate & (is_candidate.sum(axis=1, keepdims=True) > 1)
        for cluster in np.flatnonzero(needs_comparison.any(axis=0)):
            rows = np.flatnonzero(needs_comparison[:, cluster])
            distances = squared_distances(vectors[rows], exact_centroids[cluster])
            is_nearest = (clusters[rows] == cluster) | (distances < min_distances[rows])
            clusters[rows[is_nearest]], min_distances[rows[is_nearest]] = (
                cluster,
                distances[is_nearest],
            )
        yield _AssignedBatch(batch, vectors, clusters, needs_comparison.sum(axis=1))


def _update_centroids(
    projected: DataFrame, centroids: np.ndarray, simplex: Simplex
) -> np.ndarray:
    """Run one k-means iteration, collecting only one row per centroid component to the driver."""
    output_ddl = f"cluster int, size long, totals array<{_WIDE_DECIMAL}>"
    schema = _arrow_schema(output_ddl)

    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(centroids), np.int64)
        totals = np.zeros(centroids.shape, object)
        for chunk in _assign_to_centroids(batches, centroids, simplex):
            sizes += np.bincount(chunk.clusters, minlength=len(centroids))
            for cluster in np.unique(chunk.clusters):
                totals[cluster] += (
                    chunk.vectors[chunk.clusters == cluster].sum(axis=0).astype(object)
                )
        non_empty = np.flatnonzero(sizes)
        yield to_batch(
            [
                non_empty,
                sizes[non_empty],
                [list(map(Decimal, total)) for total in totals[non_empty]],
            ],
            schema,
        )

    partial_sums = projected.drop("vec_id").mapInArrow(sum_clusters, output_ddl)
    components = partial_sums.select(
        "cluster", "size", F.posexplode("totals").alias("component", "total")
    )
    new_centroids = centroids.copy()
    for cluster, component, total, size in (
        components.groupBy("cluster", "component").sum("total", "size").collect()
    ):
        new_centroids[cluster, component] = int(total) // size
    return new_centroids


def _compute_memberships(
    projected: DataFrame, centroids: np.ndarray, simplex: Simplex
) -> DataFrame:
    output_ddl = "vec_id long, cluster int, distance long, n_compared int"
    schema = _arrow_schema(output_ddl)

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _assign_to_centroids(batches, centroids, simplex):
            distances = squared_distances(
                chunk.vectors, centroids[chunk.clusters].astype(chunk.vectors.dtype)
            )
            is_overflow = distances >= 2**63
            distances = pa.array(
                np.where(is_overflow, 0, distances).astype(np.int64), mask=is_overflow
            )
            yield to_batch(
                [chunk.batch["vec_id"], chunk.clusters, distances, chunk.compared],
                schema,
            )

    return store(projected.mapInArrow(compute_distances, output_ddl))


def _long_or_none(total: int | None) -> int | None:
    return total if total is not None and total < 2**63 else None


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids`` and the resulting cluster assignments, ``members``.

    members: one row per input row with vec_id, cluster, the squared ``distance`` to the centroid, and ``n_compared``,
    the number of centroids compared exactly after pruning (0 if only one remained).
    """

    centroids: np.ndarray
    members: DataFrame

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        clusters: int,
        rounds: int,
        seed: int = 0,
        pivots: int = PIVOTS,
    ) -> "Clustering":
        """Fit k-means to (vec_id, vector) rows of equal-length integer arrays, such as the output of ``quantize``.

        Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration
        assigns every vector to its nearest centroid, then sets each non-empty cluster's centroid to its floored mean.

        Ties go to the lowest centroid index. Duplicate rows are counted separately. During initialization, rows with
        the same id are ordered by vector, and null ids sort last. With fewer rows than ``clusters`` there is one
        centroid per row, so empty input yields none. Arithmetic is exact at any magnitude, but distances that
        overflow 64 bits are reported as null. Other columns are ignored, regardless of their names.
        """
        if clusters < 1 or pivots < 1 or rounds < 0:
            raise ValueError(
                "clusters and pivots must be positive, and rounds not negative"
            )
        vectors = store(
            vectors.select(
                F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
            )
        )
        if not (row_count := vectors.count()):
            empty_members = vectors.selectExpr(
                "vec_id", "0 AS cluster", "0L AS distance", "0 AS n_compared"
            )
            return cls(np.empty((0, 0), np.int64), empty_members)

        sort_key = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        centroids = _lists_to_matrix(
            vectors.orderBy(sort_key.asc_nulls_last(), "vector")
            .limit(clusters)
            .toArrow()["vector"]
        )
        sample = vectors.sample(min(1.0, PIVOT_SAMPLE / row_count), seed).limit(
            PIVOT_SAMPLE
        )
        simplex = Simplex.spanning(_lists_to_matrix(sample.toArrow()["vector"]), pivots)
        projected = store(_with_apexes(vectors, simplex))
        for _ in range(rounds):
            previous = centroids
            centroids = _update_centroids(projected, centroids, simplex)
            if np.array_equal(previous, centroids):
                break
        return cls(centroids, _compute_memberships(projected, centroids, simplex))

    @classmethod
    def assign(
        cls, vectors: DataFrame, centroids: np.ndarray, pivots: int = PIVOTS
    ) -> "Clustering":
        """Assign vectors, such as a new batch of a corpus, to existing clusters without updating the centroids.

        The first centroids serve as pivots, so this needs a single pass and no sampling. Ties, duplicate rows, null
        ids and other columns are handled as in ``fit``. Vectors that are null, have the wrong length or contain a
        null are dropped. Empty input yields no members.
        """
        if not len(centroids) or pivots < 1:
            raise ValueError("it takes at least one centroid and one pivot")
        vectors = vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        valid_vectors = vectors.where(
            (F.size("vector") == centroids.shape[1]) & F.forall("vector", F.isnotnull)
        )
        simplex = Simplex.over(centroids[:pivots])
        return cls(
            centroids,
            _compute_memberships(
                _with_apexes(valid_vectors, simplex), centroids, simplex
            ),
        )

    def save(self, path: str) -> None:
        """Write the ``members`` table and the ``clusters`` table (from ``summary``) as Parquet to a new directory."""
        self.members.write.parquet(f"{path}/members")
        self.summary().write.parquet(f"{path}/clusters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Load a clustering written by ``save``. Only the cluster summary is collected to the driver."""
        centroid_lists = (
            spark.read.parquet(f"{path}/clusters")
            .orderBy("cluster")
            .toArrow()["centroid"]
        )
        centroids = (
            _lists_to_matrix(centroid_lists)
            if len(centroid_lists)
            else np.empty((0, 0), np.int64)
        )
        return cls(centroids, spark.read.parquet(f"{path}/members"))

    def summary(self) -> DataFrame:
        """Return one row per cluster with its id, centroid, size and inertia, plus the total inertia.

        Inertia is the sum of squared distances, or null if that overflows 64 bits.
        """
        distance_sum = F.when(
            F.count("distance") == F.count("*"),
            F.sum(F.col("distance").cast(_WIDE_DECIMAL)),
        )
        sizes = [0] * len(self.centroids)
        inertias = [0] * len(self.centroids)
        for cluster, size, inertia in (
            self.members.groupBy("cluster").agg(F.count("*"), distance_sum).collect()
        ):
            sizes[cluster], inertias[cluster] = size, (
                None if inertia is None else int(inertia)
            )
        total_inertia = None if None in inertias else sum(inertias)
        rows = [
            (
                cluster,
                centroid,
                sizes[cluster],
                _long_or_none(inertias[cluster]),
                _long_or_none(total_inertia),
            )
            for cluster, centroid in enumerate(self.centroids.tolist())
        ]
        output_ddl = "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
        return create_local_df(
            self.members.sparkSession, rows, StructType.fromDDL(output_ddl)
        )

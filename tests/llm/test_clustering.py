import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reelindex.llm.clustering import Clustering, quantize
from reelindex.llm.queries import embedding_clusters
from reelindex.llm.simplex import Simplex
from tests.llm import plain
from tests.support.tables import assert_same_rows, load


def vectors(spark, rows, num_partitions: int = 3):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(
        num_partitions
    )


def write_embeddings(folder, rows) -> str:
    columns = {"vec_id": pa.array([i for i, _ in rows], pa.int64())}
    columns["embedding"] = pa.array(
        [vector for _, vector in rows], pa.list_(pa.float32())
    )
    conflicting_columns = {
        name: pa.repeat(name, len(rows))
        for name in ("vector", "cluster", "apex", "distance")
    }
    pq.write_table(
        pa.table(columns | conflicting_columns), folder / "embeddings.parquet"
    )
    return str(folder)


def expected_report(source_dir: str) -> list[tuple]:
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in load(source_dir, "embeddings")
        if len(row["embedding"] or []) == 64
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    (centroids, members), inertias = plain.k_means(rows, 8, 10, 3), Counter()
    for _, cluster, distance in members:
        inertias[cluster] += distance
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return [
        (i, cluster, dist, inertias[cluster], inertias.total(), digests[cluster])
        for i, cluster, dist in members
    ]


@given(
    arrays(np.int64, (12, 4), elements=st.integers(-3, 3)),
    st.sampled_from([1, 1000, 2**60]),
    st.integers(1, 8),
)
@settings(deadline=None)
def test_distance_bounds_hold_for_any_pivots(points, scale, num_pivots):
    points = points * scale + np.eye(12, 4, dtype=np.int64)
    exact = np.square(points.astype(object)[:, None] - points.astype(object)).sum(
        axis=2
    )
    for simplex in (
        Simplex.over(points[:num_pivots]),
        Simplex.spanning(points, num_pivots),
    ):
        lower, upper = simplex.bounds(simplex.apexes(points), simplex.apexes(points))
        assert (lower <= exact).all() and (exact <= upper).all()


def test_distance_bounds_hold_for_ill_conditioned_simplex():
    points = np.array([[1, 0], [0, 1], [-(2**60), 0], [3, 4]])
    exact = np.square(points.astype(object)[:, None] - points.astype(object)).sum(
        axis=2
    )
    simplex = Simplex.over(points[:3])
    lower, upper = simplex.bounds(simplex.apexes(points), simplex.apexes(points))
    assert (lower <= exact).all() and (exact <= upper).all()


def test_embedding_clusters_match_reference_k_means(spark, sample_dir):
    assert_same_rows(
        embedding_clusters(spark, sample_dir).drop("n_compared"),
        expected_report(sample_dir),
    )


@pytest.mark.parametrize("usable", [0, 3, 30])
def test_invalid_vectors_are_filtered_out(spark, tmp_path, usable):
    rng = random.Random(0)
    invalid_vectors = [None, [], [0.5] * 63, [0.5] * 65]
    invalid_vectors += [
        [0.5] * 63 + [last] for last in (None, math.nan, math.inf, -math.inf)
    ]
    rows = list(
        enumerate(
            invalid_vectors
            + [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(usable)],
            -4,
        )
    )
    source_dir = write_embeddings(tmp_path, rows)
    assert len(expected_report(source_dir)) == usable
    assert_same_rows(
        embedding_clusters(spark, source_dir).drop("n_compared"),
        expected_report(source_dir),
    )


def test_fit_handles_ties_duplicates_null_ids_and_empty_clusters(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, *range(9)]), [rng.randint(-2, 2), rng.randint(-1, 1)])
        for _ in range(80)
    ] * 2
    centroids, members = plain.k_means(rows, 12, 3, 5)
    assert len({cluster for _, cluster, _ in members}) < 12
    result = Clustering.fit(vectors(spark, rows, 7), clusters=12, rounds=3, seed=5)
    assert result.centroids.tolist() == centroids
    assert_same_rows(result.members.drop("n_compared"), members)


def test_assigns_new_batch_to_saved_centroids(spark, out):
    rng = random.Random(2)
    train_rows, new_rows = (
        [(n, [rng.randint(-3, 3) for _ in range(3)]) for n in range(60)]
        for _ in range(2)
    )
    Clustering.fit(vectors(spark, train_rows), clusters=6, rounds=1).save(out)
    loaded, (centroids, members) = Clustering.load(spark, out), plain.k_means(
        train_rows, 6, 1, 0
    )
    assert loaded.centroids.tolist() == centroids
    assert_same_rows(loaded.members.drop("n_compared"), members)

    new_rows += [new_rows[0], (None, centroids[3])]
    distances = [
        np.square(np.array(centroids) - vector).sum(axis=1).tolist()
        for _, vector in new_rows
    ]
    expected = [
        (n, row.index(min(row)), min(row))
        for (n, _), row in zip(new_rows, distances, strict=True)
    ]
    assert any(row.count(min(row)) > 1 for row in distances)
    for num_pivots in (2, 16):
        batch_df = vectors(
            spark, [*new_rows, (70, None), (71, [1]), (72, [1, None, 1])]
        )
        assert_same_rows(
            Clustering.assign(batch_df, loaded.centroids, num_pivots).members.drop(
                "n_compared"
            ),
            expected,
        )
    assert Clustering.assign(vectors(spark, []), loaded.centroids).members.isEmpty()


def test_distance_bounds_prune_most_comparisons_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 300, (6, 48))[rng.integers(6, size=600)] + rng.normal(
        0, 20, (600, 48)
    )
    rows = list(enumerate(points.astype(int).tolist()))
    members_df = Clustering.fit(
        vectors(spark, rows), clusters=6, rounds=2, pivots=8
    ).members
    assert_same_rows(members_df.drop("n_compared"), plain.k_means(rows, 6, 2, 0)[1])
    assert members_df.groupBy().sum("n_compared").first()[0] < 0.2 * 6 * len(rows)


def test_large_components_are_exact_and_overflowing_distances_are_null(spark, tmp_path):
    source_dir = write_embeddings(
        tmp_path,
        list(enumerate([[3e38, 0], [3e38, 1], [-3e38, 0], [2e6, 0], [0, 0], [1, 1]])),
    )
    quantized_df = quantize(
        spark.read.parquet(f"{source_dir}/embeddings.parquet"), dimensions=2
    )
    rows = [tuple(row) for row in quantized_df.collect()]
    assert (0, [2**63 - 1, 0]) in rows
    result, (centroids, members) = Clustering.fit(
        quantized_df, clusters=2, rounds=2
    ), plain.k_means(rows, 2, 2, 0)
    assert result.centroids.tolist() == centroids
    assert_same_rows(
        result.members.drop("n_compared"),
        [(i, c, dist if dist < 2**63 else None) for i, c, dist in members],
    )
    assert {row.inertia for row in result.summary().collect()} == {None}

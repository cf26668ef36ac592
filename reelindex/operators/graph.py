"""Connected components and PageRank over the bipartite film-person credit graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.runtime import run_concurrently, stage_as_parquet
from reelindex.sources.catalogue import Catalogue

DAMPING = 0.85
RANK_ITERATIONS = 20
# Nodes with a higher degree than this are salted across several join keys to avoid skew.
EDGES_PER_SHARD = 20_000
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class CreditNetwork:
    """The credit graph, with string ids replaced by 64-bit surrogate keys to reduce downstream shuffle size.

    films: film, id
    persons: person, id
    edges: distinct (film, person) pairs where both endpoints exist
    """

    films: DataFrame
    persons: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, catalogue: Catalogue, credits: DataFrame) -> "CreditNetwork":
        def assign_surrogate_keys(df: DataFrame, key_col: str) -> DataFrame:
            return stage_as_parquet(
                df.select(F.monotonically_increasing_id().alias(key_col), "id")
            )

        films, persons = run_concurrently(
            credits.sparkSession,
            lambda: assign_surrogate_keys(catalogue.films, "film"),
            lambda: assign_surrogate_keys(catalogue.persons, "person"),
        )
        keyed_credits = credits.join(persons.toDF("person", "person_id"), "person_id")
        keyed_credits = keyed_credits.join(films.toDF("film", "film_id"), "film_id")
        return cls(
            films,
            persons,
            stage_as_parquet(keyed_credits.select("film", "person").distinct()),
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return stage_as_parquet(canonical_edges.toDF("a", "b").distinct())


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for each non-isolated node in undirected edges (a, b), with one label per component.

    Contracts the graph until no edges remain: each node merges into the node with the smallest hash among
    itself and its neighbours. Ordering by hash collapses even long chains in a logarithmic number of iterations.
    Each iteration is one aggregation and two joins, so adjacency lists are never collected in a single task.
    """
    min_hash_endpoint = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidate_cols = [
        F.explode(F.array("a", "b")).alias("node"),
        min_hash_endpoint.alias("label"),
    ]
    min_hash_label = F.min_by("label", F.xxhash64("label")).alias("label")

    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mappings.append(
            stage_as_parquet(
                edges.select(*candidate_cols).groupBy("node").agg(min_hash_label)
            )
        )
        for side in ("a", "b"):
            edges = (
                edges.join(mappings[-1].toDF(side, "label"), side)
                .drop(side)
                .withColumnRenamed("label", side)
            )
        edges = _normalize_edges(edges)

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def find_film_components(catalogue: Catalogue) -> DataFrame:
    """Return each film's connected component via shared people: its minimum film id, film count and person count."""
    network = CreditNetwork.of(catalogue, catalogue.credits)
    # Linking a person's films to one anchor film yields the same components as linking every pair.
    anchors = stage_as_parquet(
        network.edges.groupBy("person").agg(
            F.min_by("film", F.xxhash64("film")).alias("anchor")
        )
    )
    film_edges = (
        network.edges.join(anchors, "person").select("film", "anchor").toDF("a", "b")
    )
    labels = label_connected_components(film_edges).toDF("film", "label")

    person_counts = anchors.groupBy(F.col("anchor").alias("film")).count()
    members = network.films.join(labels, "film", "left").join(
        person_counts, "film", "left"
    )
    members = stage_as_parquet(
        members.select("id", F.coalesce("label", "film").alias("label"), "count")
    )
    components = members.groupBy("label").agg(
        F.min("id").alias("component"),
        F.count("*").alias("films"),
        F.zeroifnull(F.sum("count")).alias("persons"),
    )
    return members.join(stage_as_parquet(components), "label").select(
        "id", "component", "films", "persons"
    )


class _OutgoingEdges:
    """Directed edges (source, node) from one side of the bipartite graph to the other, with hot keys salted."""

    def __init__(self, edges: DataFrame, edges_per_shard: int):
        self._shards = F.ceil(F.col("degree") / edges_per_shard)
        degrees = edges.groupBy("source").agg(F.count("*").alias("degree"))
        hot_keys = stage_as_parquet(degrees.filter(F.col("degree") > edges_per_shard))
        self._salted = not hot_keys.isEmpty()
        if self._salted:
            salt = F.zeroifnull(F.pmod(F.xxhash64("node"), self._shards))
            edges = edges.join(hot_keys, "source", "left").select(
                "source", salt.alias("shard"), "node"
            )
        self._edges = edges

    def carry(self, source_df: DataFrame) -> DataFrame:
        """Join each source row to all its outgoing edges. ``source_df`` must include a ``degree`` column."""
        if self._salted:
            source_df = source_df.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
            )
        return self._edges.join(
            source_df, ["source", "shard"] if self._salted else "source"
        )


def compute_credit_page_rank(
    catalogue: Catalogue,
    iterations: int = RANK_ITERATIONS,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank ``score``, initialized to 1, of each film and person with a credit in a listed role.

    The graph is bipartite, so film scores depend only on person scores and vice versa. Propagating the two
    latest scores, ``now`` and ``before``, together therefore traverses each edge once per iteration instead of
    twice. Iterations in the same query plan also reuse the edge shuffle.
    """
    network = CreditNetwork.of(catalogue, catalogue.listed_credits)
    degree = F.col("degree")
    sides = [("person", network.persons), ("film_work", network.films)]
    out_edges = run_concurrently(
        network.edges.sparkSession,
        lambda: _OutgoingEdges(network.edges.toDF("node", "source"), edges_per_shard),
        lambda: _OutgoingEdges(network.edges.toDF("source", "node"), edges_per_shard),
    )
    score_aggs = [
        F.count("*").alias("degree"),
        (1 - DAMPING + DAMPING * F.sum(F.col("now") / degree)).alias("now"),
        F.coalesce(
            1 - DAMPING + DAMPING * F.sum(F.col("before") / degree), F.lit(1.0)
        ).alias("before"),
    ]

    def propagate_scores(scores: DataFrame, step: int) -> DataFrame:
        return (
            out_edges[step % 2]
            .carry(scores.withColumnRenamed("node", "source"))
            .groupBy("node")
            .agg(*score_aggs)
        )

    def resolve_ids(scores: DataFrame, step: int, score_col: str) -> DataFrame:
        entity, ids = sides[step % 2]
        joined = ids.toDF("node", "id").join(scores, "node")
        return joined.select(
            F.lit(entity).alias("entity"), "id", F.col(score_col).alias("score")
        )

    ranks = network.edges.groupBy(F.col("person").alias("node")).agg(
        F.count("*").alias("degree")
    )
    ranks = ranks.withColumns({"now": F.lit(1.0), "before": F.lit(None).cast("double")})
    for iteration in range(iterations):
        ranks = propagate_scores(ranks, iteration)
        if (iteration + 1) % _CHECKPOINT_INTERVAL == 0 or iteration + 1 == iterations:
            ranks = stage_as_parquet(ranks)
    other_side_ranks = propagate_scores(ranks, iterations)
    return resolve_ids(ranks, iterations, "now").unionByName(
        resolve_ids(other_side_ranks, iterations + 1, "before")
    )

"""An exact set similarity join that finds pairs of films with largely overlapping crews.

Uses prefix filtering: people are sorted by ascending frequency, and similar crews must share a person in their
prefixes. Only prefix members become join keys, which almost always excludes widely credited placeholders. See Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import evaluate_once
from reelindex.operators.graph import CreditNetwork
from reelindex.runtime import stage_as_parquet
from reelindex.sources.catalogue import Catalogue

# A person in more films than this is too frequent to be a join key alone, and is combined with a second person.
RARE_FILMS = 100
# Crews larger than this are rare and would generate many composite keys, so they join each other on single-person keys.
LARGE_CREW = 32
# Groups larger than this (crews per join key, or films per crew) are split into tiles that are joined in parallel.
TILE_ROWS = 256
_TOLERANCE = 1e-9


def _tile_count() -> Column:
    """Return an aggregate expression for the number of tiles to split a group into."""
    return F.ceil(F.count("*") / TILE_ROWS).alias("tiles")


def _explode_tiles(tile_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1))


def _repartition_for_fanout(df: DataFrame, *key: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, since AQE would otherwise coalesce the small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def _build_crews(edges: DataFrame, min_shared: int, rare_threshold: int) -> DataFrame:
    """Return each film's ``people`` by ascending frequency, the count of ``rare`` people, and the ``crew`` digest."""
    with_frequency = edges.join(
        stage_as_parquet(edges.groupBy("person").count()), "person"
    )
    crews = with_frequency.groupBy("film").agg(
        F.sort_array(F.collect_list(F.struct("count", "person")))["person"].alias(
            "people"
        ),
        F.count_if(F.col("count") <= rare_threshold).alias("rare"),
    )
    digest = F.unhex(F.sha2(F.col("people").cast("string"), 256))
    return crews.filter(F.size("people") >= min_shared).withColumn("crew", digest)


def _generate_join_keys(
    crews: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Generate each crew's prefix join keys. ``most_shared`` bounds the overlap if that key is the first match."""
    people, size = F.col("people"), F.size("people")
    prefix_end = size - F.greatest(
        F.lit(min_shared), F.ceil(size * min_similarity - _TOLERANCE)
    ).cast("int")

    def build_key(
        first_idx: Column, second_person: Column, second_idx: Column
    ) -> Column:
        key_hash = F.xxhash64(F.get(people, first_idx), second_person)
        return F.struct(
            key_hash.alias("key"), (size - second_idx + 1).alias("most_shared")
        )

    def build_keys_at(first_idx: Column) -> Column:
        single_key = F.array(build_key(first_idx, F.lit(-1), first_idx + 1))
        second_indices = F.sequence(first_idx + 1, prefix_end + 1)
        composite_keys = F.transform(
            second_indices, lambda idx: build_key(first_idx, F.get(people, idx), idx)
        )
        matches_only_large = size * min_similarity > LARGE_CREW + _TOLERANCE
        return (
            F.when((first_idx < F.col("rare")) | matches_only_large, single_key)
            .when(size > LARGE_CREW, F.concat(single_key, composite_keys))
            .otherwise(composite_keys)
        )

    keys = F.flatten(F.transform(F.sequence(F.lit(0), prefix_end), build_keys_at))
    return crews.select("crew", size.alias("size"), F.inline(keys))


def _find_similar_crews(
    crews: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return (crew_a, crew_b, shared, similarity) for pairs of different crews that meet both thresholds."""

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * (1 + min_similarity)
            >= (size_a + size_b) * min_similarity - _TOLERANCE
        )

    keys = _generate_join_keys(crews, min_shared, min_similarity)
    hot_keys = stage_as_parquet(
        keys.groupBy("key").agg(_tile_count()).filter(F.col("tiles") > 1)
    )
    keys = keys.join(hot_keys, "key", "left").fillna(1, "tiles")
    # The smaller crew in a pair must share a larger fraction of its members, so a shorter prefix suffices.
    short_prefix_keys = keys.filter(
        meets_threshold(F.col("most_shared"), F.col("size"), F.col("size"))
    )
    replicated = short_prefix_keys.select(
        "crew", "size", "most_shared", "key", _explode_tiles("tiles")
    )
    salted = keys.select(
        "crew", "size", "most_shared", "key", F.pmod(F.xxhash64("crew"), "tiles")
    )
    candidates = (
        _repartition_for_fanout(
            replicated.toDF("crew_a", "size_a", "most_a", "key", "tile"), "key", "tile"
        )
        .join(
            _repartition_for_fanout(
                salted.toDF("crew_b", "size_b", "most_b", "key", "tile"), "key", "tile"
            ),
            ["key", "tile"],
        )
        .filter(F.struct("size_a", "crew_a") < F.struct("size_b", "crew_b"))
        .filter(
            meets_threshold(
                F.least("most_a", "most_b"), F.col("size_a"), F.col("size_b")
            )
        )
        .select("crew_a", "crew_b")
        .distinct()
    )
    crew_members = crews.select("crew", "people")
    shared = F.col("shared")
    return (
        candidates.join(crew_members.toDF("crew_a", "people_a"), "crew_a")
        .join(crew_members.toDF("crew_b", "people_b"), "crew_b")
        .withColumn(
            "shared",
            evaluate_once(
                F.size(F.array_intersect("people_a", "people_b")).cast("long")
            ),
        )
        .withColumn(
            "similarity", shared / (F.size("people_a") + F.size("people_b") - shared)
        )
        .filter((shared >= min_shared) & (F.col("similarity") >= min_similarity))
        .select("crew_a", "crew_b", "shared", "similarity")
    )


def _expand_to_film_pairs(
    pairs: DataFrame, films: DataFrame, crews: DataFrame
) -> DataFrame:
    """Expand each crew pair into the Cartesian product of their films, ``a`` and ``b``, tile by tile."""
    tile_counts = crews.select("crew", "tiles")
    tiles = (
        films.join(tile_counts, "crew")
        .groupBy("crew", F.pmod(F.xxhash64("id"), "tiles"))
        .agg(F.collect_list("id"))
    )
    pairs = pairs.join(tile_counts.toDF("crew_a", "tiles_a"), "crew_a").join(
        tile_counts.toDF("crew_b", "tiles_b"), "crew_b"
    )
    for side in "ab":
        key = [f"crew_{side}", f"tile_{side}"]
        pairs = _repartition_for_fanout(
            pairs.withColumn(key[1], _explode_tiles(f"tiles_{side}")), *key
        ).join(tiles.toDF(*key, side), key)
    pairs = _repartition_for_fanout(pairs, "crew_a", "tile_a", "crew_b", "tile_b")
    return pairs.withColumn("a", F.explode("a")).withColumn("b", F.explode("b"))


def find_films_sharing_people(
    catalogue: Catalogue,
    min_shared: int = 3,
    min_similarity: float = 0.5,
    rare_threshold: int = RARE_FILMS,
) -> DataFrame:
    """Find all film pairs with at least ``min_shared`` people in common and Jaccard similarity >= ``min_similarity``.

    Identical crews are deduplicated before comparison, then expanded back to films for the output.
    """
    if min_shared < 2 or not 0 < min_similarity <= 1:
        raise ValueError(
            "min_shared must be at least 2, and min_similarity above 0 and at most 1"
        )
    network = CreditNetwork.of(catalogue, catalogue.listed_credits)
    films = stage_as_parquet(
        _build_crews(network.edges, min_shared, rare_threshold).join(
            network.films, "film"
        )
    )
    crews = stage_as_parquet(
        films.groupBy("crew", "people", "rare").agg(
            F.count("*").alias("count"), _tile_count()
        )
    )
    self_pairs = crews.filter(F.col("count") > 1).select(
        "crew", "crew", F.size("people"), F.lit(1.0)
    )
    pairs = _find_similar_crews(crews, min_shared, min_similarity).union(self_pairs)
    return (
        _expand_to_film_pairs(pairs, films, crews)
        .filter((F.col("crew_a") != F.col("crew_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("film_a"),
            F.greatest("a", "b").alias("film_b"),
            "shared",
            "similarity",
        )
    )

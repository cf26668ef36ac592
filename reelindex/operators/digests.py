"""Find the id ranges in which the index and the catalogue differ, without building documents.

A document is treated as a set of *attributes*: its scalar fields, and each distinct element of each array. Attribute
hashes are combined with XOR, so array order doesn't matter, and the same digest can be computed from the catalogue's
link tables while shuffling only ids and hashes. Digests are combined in the same way over ranges of hashed ids, and
ranges into a Merkle tree (Merkle, "A Digital Signature Based on a Conventional Encryption Function", 1987).

Digests are 64 bits, so the probability that a collision hides a differing range is 2^-64.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.id_digests import digest_columns, id_digest
from reelindex.operators.key_filter import bloom_semi_join
from reelindex.operators.ordering import union_all
from reelindex.runtime import stage_as_parquet
from reelindex.schemas import NAME_LIST_COLUMNS, PEOPLE_LIST_COLUMNS, STRING
from reelindex.sources.catalogue import Catalogue

FILMS_PER_RANGE = 8
# Each tree node has up to 2 ** BITS_PER_LEVEL children.
BITS_PER_LEVEL = 6


def _null_safe_hash(*values: Column | str) -> Column:
    """Hash the values together with their null flags, since Spark's built-in hash skips nulls."""
    return F.xxhash64(*values, *map(F.isnull, values))


def _hash_attribute(kind: str, role: Column, value_hash: Column) -> Column:
    return F.xxhash64(F.lit(kind), role, value_hash)


def _hash_genre_attribute(name_hash: Column) -> Column:
    return _hash_attribute("genre", F.lit(""), name_hash)


def _null_string() -> Column:
    return F.lit(None).cast(STRING)


def compute_document_digests(documents: DataFrame) -> DataFrame:
    """Compute each stored document's id hash (``film``) and attribute hash (``digest``), without a shuffle."""

    def hash_elements(column: str, hash_fn: Callable[[Column], Column]) -> Column:
        # Rebuilt arrays are never empty, so an empty array gets a sentinel hash that the catalogue never produces.
        hashes = F.when(
            F.size(column) == 0, F.array(F.xxhash64(F.lit(column)))
        ).otherwise(F.transform(column, hash_fn))
        return F.coalesce(hashes, F.array())

    def hash_credits(role: str) -> Column:
        def hash_person(person: Column) -> Column:
            return _hash_attribute(
                "person",
                F.lit(role),
                F.when(
                    person.isNotNull(), _null_safe_hash(person["id"], person["name"])
                ),
            )

        name_hashes = hash_elements(
            NAME_LIST_COLUMNS[role],
            lambda name: _hash_attribute("name", F.lit(role), _null_safe_hash(name)),
        )
        return F.concat(
            hash_elements(PEOPLE_LIST_COLUMNS[role], hash_person), name_hashes
        )

    scalar_hashes = F.array(_null_safe_hash("imdb_rating", "title", "description"))
    genre_hashes = hash_elements(
        "genres", lambda name: _hash_genre_attribute(_null_safe_hash(name))
    )
    distinct_hashes = F.array_distinct(
        F.concat(scalar_hashes, genre_hashes, *map(hash_credits, PEOPLE_LIST_COLUMNS))
    )
    digest = F.aggregate(
        distinct_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    return documents.select(F.xxhash64("id").alias("film"), digest.alias("digest"))


def compute_catalogue_digests(catalogue: Catalogue) -> DataFrame:
    """Compute every film's digest directly from the catalogue, matching ``compute_document_digests``."""

    def with_film_hash(df: DataFrame, film_id_column: str) -> DataFrame:
        return df.dropna(subset=film_id_column).withColumn(
            "film", F.xxhash64(film_id_column)
        )

    def select_attributes(
        df: DataFrame, origin: str, attribute_hash: Column
    ) -> DataFrame:
        return df.select(
            "film", F.lit(origin).alias("origin"), attribute_hash.alias("fact")
        )

    hash_columns = [
        _null_safe_hash("id", "full_name").alias("person"),
        _null_safe_hash("full_name").alias("name"),
    ]
    persons = catalogue.persons.select(*id_digest("id", "key"), *hash_columns)
    credits = with_film_hash(catalogue.listed_credits, "film_id").select(
        "film", "role", *id_digest("person_id", "key")
    )
    genres = catalogue.genres.select(
        F.col("id").alias("genre_id"), _null_safe_hash("name").alias("name")
    )
    name_hash = F.coalesce("name", _null_safe_hash(_null_string()))
    person_hash = F.coalesce("person", _null_safe_hash(_null_string(), _null_string()))
    credit_hashes = F.explode(
        F.array(
            _hash_attribute("person", F.col("role"), person_hash),
            _hash_attribute("name", F.col("role"), name_hash),
        )
    )
    attribute_tables = [
        select_attributes(
            with_film_hash(catalogue.films, "id"),
            "film",
            _null_safe_hash("rating", "title", "description"),
        ),
        select_attributes(
            credits.join(persons, digest_columns("key"), "left"),
            "credit",
            credit_hashes,
        ),
        select_attributes(
            with_film_hash(catalogue.tags, "film_id").join(genres, "genre_id", "left"),
            "tag",
            _hash_genre_attribute(name_hash),
        ),
    ]
    missing_genre_hash = F.when(F.bool_or(F.col("origin") == "tag"), 0).otherwise(
        _hash_genre_attribute(_null_safe_hash(_null_string()))
    )
    film_digests = (
        union_all(attribute_tables)
        .distinct()
        .groupBy("film")
        .agg(
            F.bit_xor("fact").bitwiseXOR(missing_genre_hash).alias("digest"),
            F.bool_or(F.col("origin") == "film").alias("exists"),
        )
    )
    return film_digests.filter(F.col("exists")).drop("exists")


@dataclass(frozen=True)
class MerkleDiff:
    """The leaf ``ranges`` that differ between two Merkle trees, and the number of nodes ``compared`` at all levels."""

    ranges: DataFrame
    bits: int
    compared: int

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose hashed ``id`` falls in one of the differing ranges."""
        with_range = df.withColumn("range", _hash_prefix(F.xxhash64("id"), self.bits))
        return bloom_semi_join(with_range, self.ranges, ["range"]).drop("range")


def _hash_prefix(hash_value: Column, bits: int) -> Column:
    """Return the range key of a hash: its leading ``bits`` bits, with the rest set to zero."""
    return hash_value.bitwiseAND(-(1 << 64 - bits) if bits else 0)


def range_prefix_bits(film_count: int, films_per_range: int = FILMS_PER_RANGE) -> int:
    """Return the length in bits of the hash prefix that identifies a leaf range."""
    return math.ceil(math.log2(max(film_count / films_per_range, 2)))


def build_merkle_tree(digests: DataFrame, leaf_bits: int) -> dict[int, DataFrame]:
    """Build the tree levels keyed by prefix length, root first, with one (range, digest) row per non-empty range."""
    level = digests.select(
        F.col("film").alias("range"), F.xxhash64("film", "digest").alias("digest")
    )
    tree = {}
    for prefix_bits in [leaf_bits, *reversed(range(0, leaf_bits, BITS_PER_LEVEL))]:
        by_range = level.groupBy(
            _hash_prefix(F.col("range"), prefix_bits).alias("range")
        )
        level = tree[prefix_bits] = stage_as_parquet(
            by_range.agg(F.bit_xor("digest").alias("digest"))
        )
    return dict(sorted(tree.items()))


def compare_trees(
    left: dict[int, DataFrame], right: dict[int, DataFrame]
) -> MerkleDiff:
    """Compare two Merkle trees top-down, descending only into ranges whose digests differ."""
    differing_ranges, compared_count = None, 0
    for parent_bits, bits in pairwise([None, *left]):
        nodes = left[bits].unionByName(right[bits])
        if differing_ranges is not None:
            nodes = nodes.join(
                differing_ranges.toDF("parent"),
                _hash_prefix(F.col("range"), parent_bits) == F.col("parent"),
                "left_semi",
            )
        comparisons = stage_as_parquet(
            nodes.groupBy("range").agg((F.bit_xor("digest") != 0).alias("differs"))
        )
        range_count, diff_count = comparisons.agg(
            F.count("*"), F.count_if("differs")
        ).first()
        differing_ranges = comparisons.filter("differs").select("range")
        compared_count = compared_count + range_count
        if not diff_count:
            break
    return MerkleDiff(differing_ranges, max(left), compared_count)

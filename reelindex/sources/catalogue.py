"""Storage-agnostic access to the five relational tables of the film catalogue."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions.id_digests import digest_join_condition, id_digest
from reelindex.operators.key_filter import bloom_prefilter
from reelindex.schemas import ENTITIES, ROLES
from reelindex.sources.keyed_files import KeyedFiles
from reelindex.sources.marks import Marks
from reelindex.sources.tables import read_table

# The many-to-many tables that link persons and genres to films.
LINK_TABLES = {"person": "person_film_work", "genre": "genre_film_work"}
CATALOGUE_TABLES = (*ENTITIES, *LINK_TABLES.values())
# The film id column of each table that has one.
FILM_KEYS = {
    "film_work": "id",
    "person_film_work": "film_work_id",
    "genre_film_work": "film_work_id",
}

# Takes a table name, an id column and a single-column DataFrame of ids. Returns a superset of the matching rows,
# or None to fall back to a full scan.
Lookup = Callable[[str, str, DataFrame], DataFrame | None]


class Catalogue:
    """Lazily opens catalogue tables through a function that maps a table name to a DataFrame.

    Sources that support id lookups without a full table scan also provide a ``lookup``.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        lookup: Lookup = lambda name, column, keys: None,
    ):
        self.table = cache(open_table)
        self._lookup = lookup

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, source_dir: str, verify: bool = False
    ) -> "Catalogue":
        def lookup(name: str, column: str, keys: DataFrame) -> DataFrame | None:
            return KeyedFiles(spark, source_dir, name, column).near(keys)

        return cls(partial(read_table, spark, source_dir, verify=verify), lookup)

    @classmethod
    def combined(cls, sources: Mapping[str, "Catalogue"]) -> "Catalogue":
        """Build a catalogue that reads each table from the source mapped to its name."""
        return cls(
            lambda name: sources[name].table(name),
            lambda name, *args: sources[name]._lookup(name, *args),
        )

    @property
    def films(self) -> DataFrame:
        return self.table("film_work")

    @property
    def persons(self) -> DataFrame:
        return self.table("person")

    @property
    def genres(self) -> DataFrame:
        return self.table("genre")

    @property
    def credits(self) -> DataFrame:
        """All film-person links as (film_id, person_id, role). May contain duplicates and orphaned rows."""
        return self.links("person")

    @property
    def listed_credits(self) -> DataFrame:
        """Credits for the roles included in search documents."""
        return self.credits.filter(F.col("role").isin(*ROLES))

    @property
    def tags(self) -> DataFrame:
        """All film-genre links as (film_id, genre_id). May contain duplicates and orphaned rows."""
        return self.links("genre")

    def links(self, entity: str) -> DataFrame:
        return self.table(LINK_TABLES[entity]).withColumnRenamed(
            "film_work_id", "film_id"
        )

    def existing(self, df: DataFrame, **foreign_keys: str) -> DataFrame:
        """Keep rows whose foreign keys exist in the referenced tables, e.g. ``existing(df, film_id="film_work")``."""
        for column, entity in foreign_keys.items():
            df = df.join(
                self.table(entity).select(F.col("id").alias(column)),
                column,
                "left_semi",
            )
        return df

    def replacing(self, **tables: DataFrame) -> "Catalogue":
        return Catalogue(
            lambda name: tables[name] if name in tables else self.table(name),
            lambda name, column, keys: (
                None if name in tables else self._lookup(name, column, keys)
            ),
        )

    def near(self, name: str, column: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows whose ``column`` is in the single-column DataFrame ``keys``.

        The scan is pruned as far as the source allows.
        """
        candidates = self._lookup(name, column, keys)
        return self.table(name) if candidates is None else candidates

    def with_keys(self, name: str, column: str, keys: DataFrame) -> DataFrame:
        """Return exactly the rows whose ``column`` is in ``keys``."""
        return self.near(name, column, keys).join(
            keys.toDF(column), column, "left_semi"
        )

    def only_films(self, film_ids: DataFrame) -> "Catalogue":
        """Filter films to the ``id`` values in ``film_ids`` and prefilter their links ahead of any wide join.

        A few links to other films may remain as Bloom filter false positives.
        """
        ids = film_ids.select("id")
        tables = {
            name: bloom_prefilter(self.near(name, key, ids), key, ids)
            for name, key in FILM_KEYS.items()
        }
        films = tables["film_work"]
        digests = ids.select(*id_digest("id", "wanted")).distinct()
        tables["film_work"] = films.join(
            digests, digest_join_condition("id", "wanted")
        ).select(*films.columns)
        return self.replacing(**tables)

    def only_credited(self) -> "Catalogue":
        """Prune most persons that no document references, and likewise genres if the source supports lookups."""
        ids = self.listed_credits.select("person_id")
        credited_persons = bloom_prefilter(self.near("person", "id", ids), "id", ids)
        return self.replacing(
            person=credited_persons,
            genre=self.near("genre", "id", self.tags.select("genre_id")),
        )

    def near_links_of(self, changes: DataFrame) -> "Catalogue":
        """Prefilter link tables to a superset of the links for the persons and genres in (entity, id) ``changes``."""

        def prefilter_links(entity: str, name: str) -> DataFrame:
            ids = changes.filter(F.col("entity") == entity).select("id")
            return bloom_prefilter(
                self.near(name, f"{entity}_id", ids), f"{entity}_id", ids, "inner"
            )

        return self.replacing(
            **{
                name: prefilter_links(entity, name)
                for entity, name in LINK_TABLES.items()
            }
        )

    def around_changes(
        self, watermarks: Marks, entities: Sequence[str] = ENTITIES
    ) -> "Catalogue":
        """Return a catalogue with at least the rows needed to rebuild films affected by changes after ``watermarks``.

        Sources that can push this filter down return only those rows. File sources cannot, and rely on later joins.
        """
        return self

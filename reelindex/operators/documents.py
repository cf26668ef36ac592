"""Denormalize the relational catalogue into one nested search document per film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.id_digests import (
    digest_columns,
    digest_join_condition,
    id_digest,
)
from reelindex.schemas import (
    DOCUMENT_COLUMNS,
    NAME_LIST_COLUMNS,
    PEOPLE_LIST_COLUMNS,
    STRING,
)
from reelindex.sources.catalogue import Catalogue

DEFAULT_DESCRIPTION = "Description in progress..."


def _join_persons(credits: DataFrame, persons: DataFrame) -> DataFrame:
    """Left-join credits to persons. Both ``person_id`` and ``full_name`` are null for a dangling link."""
    joined = credits.join(persons, F.col("person_id") == F.col("id"), "left")
    return joined.select("film_id", "role", F.col("id").alias("person_id"), "full_name")


def _join_genres(tags: DataFrame, genres: DataFrame) -> DataFrame:
    joined = tags.join(genres, F.col("genre_id") == F.col("id"), "left")
    return joined.select("film_id", F.col("id").alias("genre_id"), "name")


def _left_join_film_links(catalogue: Catalogue, links: DataFrame) -> DataFrame:
    """Left-join films to their links.

    Uses an inner join plus an anti join, because Spark can split skewed link partitions only in an inner join.
    """
    films = catalogue.films.select(F.col("id").alias("film_id"), "title")
    unmatched_films = films.join(
        links.select("film_id").distinct(), "film_id", "left_anti"
    )
    return films.join(links, "film_id").unionByName(
        unmatched_films, allowMissingColumns=True
    )


def flatten_credits(catalogue: Catalogue) -> DataFrame:
    """Return one row per credit of an existing film. A film with none gets one row with null credit columns."""
    return _left_join_film_links(
        catalogue, _join_persons(catalogue.credits, catalogue.persons)
    )


def flatten_genres(catalogue: Catalogue) -> DataFrame:
    """Return one row per genre link of an existing film. A film with none gets one row with null genre columns."""
    return _left_join_film_links(
        catalogue, _join_genres(catalogue.tags, catalogue.genres)
    )


def _collect_sorted_set(value: Column, is_null: Column, condition: Column) -> Column:
    """Collect distinct values in ascending order, nulls last. Return null if no row matches ``condition``."""
    entries = F.collect_set(
        F.when(condition, F.struct(is_null.alias("is_null"), value.alias("value")))
    )
    return F.when(F.size(entries) > 0, F.sort_array(entries)["value"])


def distinct_names(people: Column) -> Column:
    """Return the deduplicated names from an array of people in ascending order, nulls last."""
    return F.array_sort(F.array_distinct(people["name"]))


def _with_link_aggregates(
    films: DataFrame, links: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate ``links`` per film and left-join the result to ``films``, using the ``film`` id digest as the join key."""
    key_columns = digest_columns("film")
    return films.join(
        links.groupBy(*key_columns).agg(*aggregates),
        digest_join_condition("id", "film"),
        "left",
    ).drop(*key_columns)


def with_people(films: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add arrays of distinct people and names for each role. Both are null if the film has no credits in that role."""
    person = F.struct(F.col("person_id").alias("id"), F.col("full_name").alias("name"))
    role_aggregates = [
        _collect_sorted_set(
            person, F.col("person_id").isNull(), F.col("role") == role
        ).alias(column)
        for role, column in PEOPLE_LIST_COLUMNS.items()
    ]
    credits = catalogue.listed_credits.select(
        *id_digest("film_id", "film"), *id_digest("person_id", "person"), "role"
    )
    persons = catalogue.persons.select(F.col("id").alias("person_id"), "full_name")
    enriched_credits = credits.join(
        persons, digest_join_condition("person_id", "person"), "left"
    )
    name_columns = {
        NAME_LIST_COLUMNS[role]: distinct_names(F.col(column))
        for role, column in PEOPLE_LIST_COLUMNS.items()
    }
    return _with_link_aggregates(films, enriched_credits, *role_aggregates).withColumns(
        name_columns
    )


def with_genre_names(films: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add the distinct genre names as ``genres``. A film without links gets ``[null]``, as downstream consumers expect."""
    names = _collect_sorted_set(F.col("name"), F.col("name").isNull(), F.lit(True))
    tags = _join_genres(catalogue.tags, catalogue.genres).select(
        *id_digest("film_id", "film"), "name"
    )
    default_genres = F.array(F.lit(None).cast(STRING))
    return _with_link_aggregates(films, tags, names.alias("genres")).withColumn(
        "genres", F.coalesce("genres", default_genres)
    )


def select_scalar_fields(films: DataFrame) -> DataFrame:
    """Select the document fields that come directly from the film table."""
    return films.select(
        "id", F.col("rating").alias("imdb_rating"), "title", "description"
    )


def build_documents(catalogue: Catalogue) -> DataFrame:
    """Build a search document for every film in the catalogue.

    Each link table is aggregated separately to one row per film. This avoids a cross product of credits and
    genres, and the film's text is shuffled at most once.
    """
    films = with_genre_names(
        with_people(select_scalar_fields(catalogue.films), catalogue), catalogue
    )
    return films.select(*DOCUMENT_COLUMNS)


def with_defaults(
    documents: DataFrame, description: str = DEFAULT_DESCRIPTION
) -> DataFrame:
    """Fill null descriptions with a placeholder and null name arrays with empty arrays."""
    name_columns = {
        column: F.coalesce(column, F.array()) for column in NAME_LIST_COLUMNS.values()
    }
    return documents.withColumns(
        {"description": F.coalesce("description", F.lit(description)), **name_columns}
    )


def explode_people(documents: DataFrame) -> DataFrame:
    """Explode the three people arrays into (id, role, elem, person_id, name) rows."""
    role_structs = [
        F.struct(F.lit(role).alias("role"), F.col(c).alias("people"))
        for role, c in PEOPLE_LIST_COLUMNS.items()
    ]
    return (
        documents.select("id", F.inline(F.array(*role_structs)))
        .select("id", "role", F.posexplode("people").alias("elem", "person"))
        .select(
            "id", "role", "elem", F.col("person.id").alias("person_id"), "person.name"
        )
    )

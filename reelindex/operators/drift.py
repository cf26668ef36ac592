"""Detect and repair drift between the index and the catalogue that polling misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import bind
from reelindex.operators.documents import distinct_names, explode_people
from reelindex.schemas import (
    CONTENT_COLUMNS,
    DOCUMENT_SCHEMA,
    NAME_LIST_COLUMNS,
    PERSON_ARRAY,
    PEOPLE_LIST_COLUMNS,
    ROLES,
    STRING_ARRAY,
)
from reelindex.sources.catalogue import Catalogue


def _differs(column: str) -> Column:
    """Check whether the stored and rebuilt values differ, comparing arrays as sets."""
    data_type = DOCUMENT_SCHEMA[column].dataType

    def canonicalize(value: Column) -> Column:
        # Serialize to JSON first: Spark deduplicates strings by hashing, but structs by pairwise comparison.
        if data_type == PERSON_ARRAY:
            value = F.transform(value, lambda person: F.to_json(person))
        return (
            F.sort_array(F.array_distinct(value))
            if data_type in (PERSON_ARRAY, STRING_ARRAY)
            else value
        )

    stored = F.col(f"stored.{column}")
    rebuilt = F.col(f"rebuilt.{column}")
    return ~(
        stored.eqNullSafe(rebuilt)
        | canonicalize(stored).eqNullSafe(canonicalize(rebuilt))
    )


def compare_documents(
    stored: DataFrame, rebuilt: DataFrame, with_rebuilt: bool = False
) -> DataFrame:
    """Return the ids that are 'missing', 'orphan' or 'stale' in the index, with any stale columns in ``fields``.

    ``with_rebuilt`` adds the columns of the rebuilt document, which are null for an orphan.
    """

    def nest_content(documents: DataFrame, alias: str) -> DataFrame:
        return documents.select("id", F.struct(*CONTENT_COLUMNS).alias(alias))

    joined = nest_content(stored, "stored").join(
        nest_content(rebuilt, "rebuilt"), "id", "full"
    )
    unmatched_status = F.when(F.col("stored").isNull(), "missing").when(
        F.col("rebuilt").isNull(), "orphan"
    )
    stale_fields = F.array_compact(
        F.array(*[F.when(_differs(name), name) for name in sorted(CONTENT_COLUMNS)])
    )
    comparisons = joined.select(
        "id",
        unmatched_status.otherwise("stale").alias("status"),
        F.when(unmatched_status.isNull(), stale_fields)
        .otherwise(F.array())
        .alias("fields"),
        *[f"rebuilt.{name}" for name in CONTENT_COLUMNS if with_rebuilt],
    )
    return comparisons.filter((F.col("status") != "stale") | (F.size("fields") > 0))


def find_credit_changes(catalogue: Catalogue, index: DataFrame) -> DataFrame:
    """Return the credits 'added' to or 'removed' from each film since it was indexed."""
    key_columns = ["id", "role", "person_id"]
    current = catalogue.existing(
        catalogue.listed_credits, person_id="person"
    ).withColumnRenamed("film_id", "id")
    stored = explode_people(index).filter(F.col("person_id").isNotNull())
    all_credits = current.select(
        *key_columns, F.lit(True).alias("is_current")
    ).unionByName(stored.select(*key_columns, F.lit(False).alias("is_current")))
    classified_credits = all_credits.groupBy(*key_columns).agg(
        F.when(F.bool_and("is_current"), "added")
        .when(~F.bool_or("is_current"), "removed")
        .alias("change_type")
    )
    indexed_films = catalogue.existing(index.select("id"), id="film_work")
    return classified_credits.dropna(subset="change_type").join(
        indexed_films, "id", "left_semi"
    )


def find_orphan_ids(catalogue: Catalogue, index: DataFrame) -> DataFrame:
    """Return the ids of documents whose film has been deleted."""
    return index.select("id").join(catalogue.films, "id", "left_anti")


def find_ids_with_dangling_refs(catalogue: Catalogue, index: DataFrame) -> DataFrame:
    """Return the ids of documents that reference a person id or genre name no longer in the catalogue."""
    person_refs = explode_people(index).select("id", "person_id").dropna()
    genre_refs = index.select("id", F.explode("genres").alias("name")).dropna()
    dangling_person_refs = person_refs.join(
        catalogue.persons.select(F.col("id").alias("person_id")),
        "person_id",
        "left_anti",
    )
    dangling_genre_refs = genre_refs.join(
        catalogue.genres.select("name"), "name", "left_anti"
    )
    return (
        dangling_person_refs.select("id")
        .unionByName(dangling_genre_refs.select("id"))
        .distinct()
    )


def _list_entry(element_index: Column, is_stored: bool, person: Column) -> Column:
    return F.struct(
        element_index.alias("elem"),
        F.lit(is_stored).alias("is_stored"),
        person.alias("person"),
    )


def _apply_patches(people: Column, patches: Column) -> Column:
    """Replace array elements by index. Sorting puts each patch immediately before the element it replaces."""
    stored = F.transform(people, lambda person, i: _list_entry(i, True, person))
    return bind(
        F.sort_array(F.concat(patches, stored)),
        lambda merged: F.filter(
            merged,
            lambda entry, i: ~entry["elem"].eqNullSafe(F.get(merged, i - 1)["elem"]),
        ),
    )["person"]


def refresh_names(index: DataFrame, persons: DataFrame) -> DataFrame:
    """Update stale person names and return only the affected documents. ``renamed`` counts the updated entries."""
    current_names = persons.select(F.col("id").alias("person_id"), "full_name")
    stale_entries = (
        explode_people(index)
        .join(current_names, "person_id")
        .filter(~F.col("name").eqNullSafe(F.col("full_name")))
    )
    person = F.struct(F.col("person_id").alias("id"), F.col("full_name").alias("name"))
    patch = _list_entry(F.col("elem"), False, person)
    patches = stale_entries.groupBy("id").agg(
        F.count("*").cast("int").alias("renamed"),
        *[
            F.collect_list(F.when(F.col("role") == role, patch)).alias(role)
            for role in ROLES
        ],
    )
    documents = index.join(patches, "id")
    for role in ROLES:
        people_column = PEOPLE_LIST_COLUMNS[role]
        names_column = NAME_LIST_COLUMNS[role]
        has_patches = F.size(role) > 0
        documents = documents.withColumn(
            people_column,
            F.when(
                has_patches, _apply_patches(F.col(people_column), F.col(role))
            ).otherwise(F.col(people_column)),
        ).withColumn(
            names_column,
            F.when(has_patches, distinct_names(F.col(people_column))).otherwise(
                F.col(names_column)
            ),
        )
    return documents.drop(*ROLES)

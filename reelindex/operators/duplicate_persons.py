"""Deduplicate person records that share a normalized name and are credited in the same film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.analyzer import lower_case
from reelindex.operators.graph import label_connected_components
from reelindex.runtime import stage_as_parquet
from reelindex.sources.catalogue import Catalogue


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(lower_case(name)), " +", " "), F.lit(""))


def find_duplicate_groups(catalogue: Catalogue) -> DataFrame:
    """Group duplicate persons into connected components, returning (id, full_name, kept_id, films, merged_films).

    ``kept_id`` is the group's canonical record: the member with the most films, with ties broken by lowest id.
    ``merged_films`` counts the distinct films across all members.
    """
    person_names = catalogue.persons.select(
        F.col("id").alias("person_id"), normalize_name(F.col("full_name")).alias("name")
    )
    shared_names = stage_as_parquet(
        person_names.dropna().groupBy("name").count().filter(F.col("count") > 1)
    )
    candidates = person_names.join(shared_names, "name", "left_semi")
    credits = catalogue.existing(
        catalogue.credits.join(candidates, "person_id"), film_id="film_work"
    )
    credits = stage_as_parquet(
        credits.select("film_id", "name", "person_id").distinct()
    )

    # Linking each (film, name) group to one anchor gives the same connected components as linking every pair.
    film_name_groups = credits.groupBy("film_id", "name").agg(
        F.min("person_id").alias("anchor"), F.count("*").alias("persons")
    )
    edges = credits.join(
        stage_as_parquet(film_name_groups.filter(F.col("persons") > 1)),
        ["film_id", "name"],
    ).select("person_id", "anchor")
    labeled_credits = stage_as_parquet(
        credits.join(
            label_connected_components(edges.toDF("a", "b")).toDF("person_id", "label"),
            "person_id",
        )
    )

    members = labeled_credits.groupBy(F.col("person_id").alias("id"), "label").agg(
        F.count("*").alias("films")
    )
    canonical_ids = members.groupBy("label").agg(
        F.min_by("id", F.struct(-F.col("films"), "id")).alias("kept_id")
    )
    merged_film_counts = labeled_credits.groupBy("label").agg(
        F.count_distinct("film_id").alias("merged_films")
    )
    groups = members.join(
        stage_as_parquet(canonical_ids.join(merged_film_counts, "label")), "label"
    ).join(catalogue.persons, "id")
    return groups.select("id", "full_name", "kept_id", "films", "merged_films")


def _get_merge_mapping(groups: DataFrame) -> DataFrame:
    return groups.filter(F.col("id") != F.col("kept_id")).select(
        F.col("id").alias("person_id"), "kept_id"
    )


def merge_groups(catalogue: Catalogue, groups: DataFrame) -> Catalogue:
    """Return a catalogue with each duplicate group merged into its canonical person and the links remapped.

    ``groups`` is the output of ``find_duplicate_groups``.
    """
    merge_mapping = _get_merge_mapping(groups)
    links = catalogue.table("person_film_work")
    remapped_links = links.join(merge_mapping, "person_id", "left").withColumn(
        "person_id", F.coalesce("kept_id", "person_id")
    )
    persons = catalogue.persons.join(
        merge_mapping.withColumnRenamed("person_id", "id"), "id", "left_anti"
    )
    return catalogue.replacing(
        person=persons, person_film_work=remapped_links.select(*links.columns)
    )


def find_films_to_rebuild(catalogue: Catalogue, groups: DataFrame) -> DataFrame:
    """Return the ``id`` of each film with a link that ``merge_groups`` remaps."""
    affected_ids = catalogue.credits.join(
        _get_merge_mapping(groups), "person_id", "left_semi"
    ).select(F.col("film_id").alias("id"))
    return catalogue.films.select("id").join(affected_ids.distinct(), "id", "left_semi")

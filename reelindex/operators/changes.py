"""Detect changed rows and resolve them to the affected films through the link tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import floor_div, instant
from reelindex.operators.ordering import number_rows, union_all
from reelindex.runtime import materialize
from reelindex.schemas import ENTITIES, TIMESTAMP
from reelindex.sources.catalogue import LINK_TABLES, Catalogue
from reelindex.sources.marks import Marks

BATCH_SIZE = 100


def changed_rows(
    table: DataFrame, watermark: datetime | None, until: datetime | None = None
) -> DataFrame:
    """Return the rows where ``watermark < updated_at <= until``.

    Rows with a null ``updated_at`` are included only when there is no watermark.
    Both bounds are literals, so the filters are pushed down to the Parquet or JDBC scan.
    """
    updated_at = F.col("updated_at")
    if watermark:
        table = table.filter(updated_at > instant(watermark))
    if until:
        table = table.filter(updated_at.isNull() | (updated_at <= instant(until)))
    return table


def pending_changes(
    catalogue: Catalogue,
    watermarks: Marks,
    entities: Sequence[str] = ENTITIES,
    until: datetime | None = None,
) -> DataFrame:
    """Return the changed rows of the tracked tables as (entity, id, updated_at)."""
    return union_all(
        changed_rows(catalogue.table(entity), watermarks.get(entity), until).select(
            F.lit(entity).alias("entity"), "id", "updated_at"
        )
        for entity in entities
    )


def summarize_backlog(
    catalogue: Catalogue,
    watermarks: Marks,
    entities: Sequence[str] = ENTITIES,
    until: datetime | None = None,
) -> DataFrame:
    """Return each table's changed row count and its watermarks before and after processing those rows."""

    def summarize_entity(entity: str) -> DataFrame:
        old_watermark = (
            instant(watermarks[entity])
            if entity in watermarks
            else F.lit(None).cast(TIMESTAMP)
        )
        return changed_rows(
            catalogue.table(entity), watermarks.get(entity), until
        ).select(
            F.lit(entity).alias("entity"),
            old_watermark.alias("old_mark"),
            F.coalesce(F.max("updated_at"), old_watermark).alias("new_mark"),
            F.count("*").alias("changed_rows"),
        )

    return union_all(map(summarize_entity, entities))


def map_changes_to_films(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Map each change to every ``film_id`` it affects, one row per link. The film may not exist.

    ``changes`` must be unique on (entity, id), so that the joins never return more rows than the link tables.
    """
    film_changes = [
        changes.filter(F.col("entity") == "film_work").withColumn(
            "film_id", F.col("id")
        )
    ]
    for entity in LINK_TABLES:
        links = catalogue.links(entity).select(
            F.col(f"{entity}_id").alias("id"), "film_id"
        )
        film_changes.append(links.join(changes.filter(F.col("entity") == entity), "id"))
    return union_all(film_changes)


def affected_links(catalogue: Catalogue, entity: str, changed: Catalogue) -> DataFrame:
    """Return the rows of an entity's link table that reference a film or entity row in ``changed``."""
    links = catalogue.table(LINK_TABLES[entity])
    changed_films, changed_entities = (
        changed.table(name).select(F.col("id").alias(name))
        for name in ("film_work", entity)
    )
    film_id = F.col("film_work_id")
    entity_id = F.col(f"{entity}_id")
    joined = links.join(changed_films, film_id == F.col("film_work"), "left").join(
        changed_entities, entity_id == F.col(entity), "left"
    )
    return joined.dropna(how="all", subset=["film_work", entity]).select(*links.columns)


def affected_film_ids(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Return the distinct film ids (``id``) affected by ``changes``."""
    return (
        map_changes_to_films(catalogue.near_links_of(changes), changes)
        .select(F.col("film_id").alias("id"))
        .distinct()
    )


def get_affected_films(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Return one (id, updated_at) row per existing film affected by ``changes``."""
    return catalogue.films.select("id", "updated_at").join(
        affected_film_ids(catalogue, changes), "id", "left_semi"
    )


def _get_change_film_links(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    return (
        map_changes_to_films(catalogue, changes)
        .select("entity", "id", "film_id")
        .distinct()
    )


def get_rebuild_reasons(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Return each affected film with a ``film_changed`` flag and counts of its changed persons and genres."""
    entity = F.col("entity")
    by_film = _get_change_film_links(catalogue, changes).groupBy(
        F.col("film_id").alias("id")
    )
    reasons = by_film.agg(
        F.bool_or(entity == "film_work").alias("film_changed"),
        F.count_if(entity == "person").alias("changed_persons"),
        F.count_if(entity == "genre").alias("changed_genres"),
    )
    return catalogue.films.select("id", "updated_at").join(reasons, "id")


def assign_first_pass(reasons: DataFrame) -> DataFrame:
    """Assign each film to its first matching pass (person, genre, film) and count later matches as skipped."""
    person_changed = F.col("changed_persons") > 0
    genre_changed = F.col("changed_genres") > 0
    pass_count = (
        person_changed.cast("int")
        + genre_changed.cast("int")
        + F.col("film_changed").cast("int")
    )
    first_pass = (
        F.when(person_changed, "person").when(genre_changed, "genre").otherwise("film")
    )
    return reasons.select(
        "id",
        "updated_at",
        first_pass.alias("handled_in"),
        (pass_count - 1).alias("skipped"),
    )


def compute_fanout(
    catalogue: Catalogue, changes: DataFrame, index: DataFrame
) -> DataFrame:
    """Count the films of each changed person and genre: total, indexed, and affected by no other change."""
    change_links = materialize(_get_change_film_links(catalogue, changes))
    indexed = index.select(F.col("id").alias("film_id"), F.lit(True).alias("indexed"))
    film_change_counts = catalogue.existing(
        change_links.groupBy("film_id").count(), film_id="film_work"
    )
    totals = (
        change_links.filter(F.col("entity") != "film_work")
        .join(
            materialize(film_change_counts.join(indexed, "film_id", "left")), "film_id"
        )
        .groupBy("entity", "id")
        .agg(
            F.count("*").alias("films"),
            F.count("indexed").alias("indexed_films"),
            F.count_if(F.col("count") == 1).alias("sole_cause_films"),
        )
    )
    linked_changes = changes.filter(F.col("entity") != "film_work").select(
        "entity", "id"
    )
    return linked_changes.join(totals, ["entity", "id"], "left").fillna(0)


def processing_order() -> list[Column]:
    """Return sort keys that put the oldest update first. The id breaks ties, which are common after bulk updates."""
    return [F.asc_nulls_last("updated_at"), F.asc("id")]


def build_pass_queues(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Return the films affected by each entity's changes, numbered in processing order within that entity's pass."""
    film_changes = map_changes_to_films(catalogue, changes)
    candidates = film_changes.select(
        F.col("entity").alias("pass_name"), F.col("film_id").alias("id")
    ).distinct()
    films = candidates.join(catalogue.films.select("id", "updated_at"), "id")
    numbered = number_rows(films, processing_order(), within=["pass_name"])
    return numbered.select("pass_name", "position", "id", "updated_at")


def assign_load_batches(films: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add 1-based ``batch`` and ``slot`` columns, filling batches deterministically in processing order."""
    offset = F.col("position") - 1
    return number_rows(films, processing_order()).select(
        *films.columns,
        (floor_div(offset, batch_size) + 1).alias("batch"),
        (offset % batch_size + 1).cast("int").alias("slot"),
    )

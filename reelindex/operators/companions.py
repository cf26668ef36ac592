"""Build the companion indexes, with one document per person and one per genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import finite_or_null
from reelindex.operators.ordering import collect_top_per_group
from reelindex.runtime import materialize
from reelindex.sources.catalogue import Catalogue

FILM_COUNT_COLUMNS = {"director": "directed", "actor": "acted", "writer": "wrote"}


def _rated_films(catalogue: Catalogue) -> DataFrame:
    rating = finite_or_null(F.col("rating")).alias("imdb_rating")
    return catalogue.films.select(F.col("id").alias("film_id"), "title", rating)


def build_person_documents(catalogue: Catalogue, top_n: int = 10) -> DataFrame:
    """Build one document per person with their film count per role and their top-rated films."""
    count_columns = list(FILM_COUNT_COLUMNS.values())
    role_flags = [
        F.bool_or(F.col("role") == role).alias(name)
        for role, name in FILM_COUNT_COLUMNS.items()
    ]
    film_roles = catalogue.listed_credits.groupBy("person_id", "film_id").agg(
        *role_flags
    )
    person_films = materialize(
        film_roles.join(_rated_films(catalogue), "film_id").withColumnRenamed(
            "person_id", "id"
        )
    )

    role_counts = person_films.groupBy("id").agg(
        *[F.count_if(name).alias(name) for name in count_columns]
    )
    film = F.struct(F.col("film_id").alias("id"), "title", "imdb_rating")
    top_films = collect_top_per_group(
        person_films,
        "id",
        [F.desc_nulls_last("imdb_rating"), "film_id"],
        top_n,
        film,
        "top_films",
    )
    return (
        catalogue.persons.select("id", "full_name")
        .join(role_counts, "id", "left")
        .join(top_films, "id", "left")
        .fillna(0, count_columns)
        .withColumn("top_films", F.coalesce("top_films", F.array()))
    )


def build_genre_documents(catalogue: Catalogue, top_n: int = 10) -> DataFrame:
    """Build one document per genre with its film count, mean rating, top-rated films and most frequent actors."""
    tagged_films = catalogue.tags.distinct().join(_rated_films(catalogue), "film_id")
    genre_films = materialize(
        tagged_films.select(F.col("genre_id").alias("id"), "film_id", "imdb_rating")
    )

    genre_stats = genre_films.groupBy("id").agg(
        F.count("*").alias("films"), F.avg("imdb_rating").alias("mean_rating")
    )
    rated_films = genre_films.filter(F.col("imdb_rating").isNotNull())
    top_films = collect_top_per_group(
        rated_films,
        "id",
        [F.desc("imdb_rating"), "film_id"],
        top_n,
        F.col("film_id"),
        "top_films",
    )

    actor_credits = (
        catalogue.credits.filter(F.col("role") == "actor")
        .select("film_id", "person_id")
        .distinct()
    )
    actor_counts = (
        actor_credits.join(genre_films, "film_id").groupBy("id", "person_id").count()
    )
    genre_actors = actor_counts.join(
        catalogue.persons.select(F.col("id").alias("person_id"), "full_name"),
        "person_id",
    )
    actor = F.struct(F.col("person_id").alias("id"), F.col("full_name").alias("name"))
    top_actors = collect_top_per_group(
        genre_actors, "id", [F.desc("count"), "person_id"], top_n, actor, "top_actors"
    )
    return (
        catalogue.genres.select("id", "name")
        .join(genre_stats, "id", "left")
        .join(top_films, "id", "left")
        .join(top_actors, "id", "left")
        .fillna(0, ["films"])
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("top_films", "top_actors")}
        )
    )

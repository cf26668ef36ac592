"""Predict a film's genre from its title and description with naive Bayes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions.analyzer import Analyzer
from reelindex.models.features import TEST, TRAIN, split_of
from reelindex.operators.corpus import concat_full_text
from reelindex.operators.ordering import number_rows
from reelindex.runtime import materialize, ensure_parallelism, stage_as_parquet
from reelindex.schemas import INT, LONG, STRING, build_schema
from reelindex.sinks.tables import write_table
from reelindex.sources.catalogue import Catalogue

# Pseudo-count of films added to every term, distributed across genres in proportion to their priors.
SMOOTHING = 4.0
# Store log odds as fixed-point integers so that sums are exact and identical texts always get the same score.
_WEIGHT_SCALE = 1e6
# Bias feature present in every film; its weights are the genres' log priors.
_PRIOR_FEATURE = -1

_WEIGHTS_SCHEMA = build_schema(feature=LONG, genre_id=STRING, weight=LONG)


def genre_examples(catalogue: Catalogue, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """Return every film with its ``split``, its genre ids as ``labels`` and its hashed terms as ``features``."""
    tags = catalogue.existing(catalogue.tags, genre_id="genre")
    labels = tags.groupBy(F.col("film_id").alias("id")).agg(
        F.collect_set("genre_id").alias("labels")
    )
    hashed = F.transform(
        analyzer.distinct_terms(concat_full_text()), lambda term: F.xxhash64(term)
    )
    films = ensure_parallelism(catalogue.films).select(
        "id", F.array_append(hashed, F.lit(_PRIOR_FEATURE).cast(LONG)).alias("features")
    )
    labelled = films.join(labels.hint("merge"), "id", "left")
    return materialize(
        labelled.withColumn("split", split_of(F.col("labels").isNotNull()))
    )


@dataclass(frozen=True)
class GenreModel:
    """Naive Bayes genre classifier, with log odds stored as a table of (feature, genre_id, weight).

    A term that never occurs in a genre has a weight of exactly 0 for it and needs no row. The table is therefore
    sparse and scales to any number of genres.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "GenreModel":
        """Fit on the training split. A film with several genres splits its term counts evenly among them."""
        train_df = examples.filter(F.col("split") == TRAIN).withColumn(
            "share", 1 / F.size("labels")
        )
        film_genres = train_df.select(
            "features", "share", F.explode("labels").alias("genre_id")
        )
        genre_counts = film_genres.groupBy("genre_id").count()
        priors = stage_as_parquet(
            genre_counts.select(
                "genre_id",
                (F.col("count") / genre_counts.agg(F.sum("count")).scalar()).alias(
                    "prior"
                ),
            )
        )
        by_feature = film_genres.withColumn("feature", F.explode("features")).groupBy(
            "feature", "genre_id"
        )
        counts = by_feature.agg(F.sum("share").alias("films")).join(priors, "genre_id")
        prior = F.col("prior")
        odds = F.when(F.col("feature") == _PRIOR_FEATURE, prior).otherwise(
            1 + F.col("films") / (SMOOTHING * prior)
        )
        return cls(
            counts.select(
                "feature",
                "genre_id",
                F.round(F.log(odds) * _WEIGHT_SCALE).cast(LONG).alias("weight"),
            )
        )

    def save(self, path: str) -> None:
        write_table(self.weights, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GenreModel":
        return cls(spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights"))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Predict each film's most likely ``genre_id``, which is null only if there was no training data.

        A feature's weights are joined and shuffled as one row, and only exploded by genre in the task that sums them.
        """
        genre_ids = self.weights.filter(F.col("feature") == _PRIOR_FEATURE).select(
            "genre_id"
        )
        genres = stage_as_parquet(
            number_rows(genre_ids, ["genre_id"]).select(
                "genre_id", F.col("position").cast(INT).alias("genre")
            )
        )
        by_feature = self.weights.join(genres, "genre_id").groupBy("feature")
        nested_weights = by_feature.agg(
            F.collect_list(F.struct("genre", "weight")).alias("odds")
        )
        log_odds = nested_weights.select("feature", "odds.genre", "odds.weight")
        # Force a sort-merge join: both sides use many times their estimated size in memory, so neither is safe to broadcast.
        joined = examples.select("id", F.explode("features").alias("feature")).join(
            log_odds.hint("merge"), "feature"
        )
        genre_weights = joined.repartition("id").select(
            "id", F.inline(F.arrays_zip("genre", "weight"))
        )
        scores = genre_weights.groupBy("id", "genre").agg(
            F.sum("weight").alias("score")
        )
        top_genres = scores.groupBy("id").agg(
            F.array_max(F.collect_list(F.struct("score", "genre")))["genre"].alias(
                "genre"
            )
        )
        predictions = examples.select("id", "split").join(
            top_genres.hint("merge"), "id", "left"
        )
        return predictions.join(genres, "genre", "left").drop("genre")

    def evaluate(self, examples: DataFrame, predictions: DataFrame) -> DataFrame:
        """Compute the test-set hit rate of the model and of a baseline that always predicts the most frequent genre."""
        priors = self.weights.filter(F.col("feature") == _PRIOR_FEATURE)
        most_frequent_genre = priors.agg(
            F.max(F.struct("weight", "genre_id"))["genre_id"]
        ).scalar()
        test_df = examples.filter(F.col("split") == TEST).join(
            predictions.drop("split"), "id"
        )
        return test_df.withColumn("baseline", most_frequent_genre).agg(
            F.count("*").alias("test_films"),
            F.avg(F.array_contains("labels", F.col("genre_id")).cast("int")).alias(
                "hit_rate"
            ),
            F.avg(F.array_contains("labels", F.col("baseline")).cast("int")).alias(
                "baseline_hit_rate"
            ),
        )

"""Predict a film's rating from its type, genres and people.

Each categorical feature, such as a director, is target-encoded as an effect: the smoothed mean deviation of its
training films from the global mean. Effects are averaged per film and feature kind, and a linear regression combines
the kinds. The effects are stored as a table, so the model scales to any number of people.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelindex.models.features import TEST, TRAIN, split_of
from reelindex.runtime import (
    materialize,
    run_concurrently,
    create_local_df,
    stage_as_parquet,
)
from reelindex.schemas import DOUBLE, LONG, ROLES, build_schema
from reelindex.sinks.tables import write_table
from reelindex.sources.catalogue import Catalogue

LOWEST, HIGHEST = 0.0, 10.0
KINDS = ("type", "genre", *ROLES)
# Pseudo-count of average-rated films added to each feature to shrink its effect towards 0.
SHRINKAGE = 10.0
RIDGE = 0.01

_EFFECTS_SCHEMA = build_schema(trait=LONG, films=LONG, excess=DOUBLE)
_BLEND_SCHEMA = build_schema(
    mean=DOUBLE, intercept=DOUBLE, coefficients=ArrayType(DOUBLE)
)


def rating_examples(catalogue: Catalogue) -> DataFrame:
    """Return every film with its ``split``, ``rating`` and ``known`` (the rating, or null outside the training set)."""
    films = catalogue.films.withColumn(
        "split", split_of(F.col("rating").between(LOWEST, HIGHEST))
    )
    return films.select(
        "id",
        "split",
        "rating",
        F.when(F.col("split") == TRAIN, F.col("rating")).alias("known"),
    )


def film_features(catalogue: Catalogue) -> DataFrame:
    """Return each film's distinct (``kind``, hashed ``trait``) rows, at least its type, with ``split`` and ``known``."""
    types = catalogue.films.select(
        "id", F.lit("type").alias("kind"), F.col("type").alias("value")
    )
    genres = catalogue.tags.select("film_id", F.lit("genre"), "genre_id")
    people = catalogue.listed_credits.select("film_id", "role", "person_id")
    features = types.union(genres.union(people).dropna())
    hashed = features.select("id", "kind", F.xxhash64("kind", "value").alias("trait"))
    return materialize(
        hashed.join(rating_examples(catalogue).drop("rating"), "id").distinct()
    )


def _film_effects(features: DataFrame, effects: DataFrame, mean: float) -> DataFrame:
    """Return one row per film with its mean effect per kind, using leave-one-out encoding for training films."""
    own_residual = F.zeroifnull(F.col("known") - mean)
    own_count = F.col("known").isNotNull().cast("int")
    effect = F.zeroifnull(
        (F.col("excess") - own_residual) / (F.col("films") - own_count + SHRINKAGE)
    )
    mean_effects = [
        F.zeroifnull(F.avg(F.when(F.col("kind") == kind, effect))) for kind in KINDS
    ]
    by_film = features.join(effects, "trait", "left").groupBy("id", "split", "known")
    return by_film.agg(F.array(*mean_effects).alias("effects"))


@dataclass(frozen=True)
class RatingModel:
    effects: DataFrame
    mean: float
    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, features: DataFrame) -> "RatingModel":
        mean, variance = examples.agg(F.avg("known"), F.var_pop("known")).first()
        mean = (LOWEST + HIGHEST) / 2 if mean is None else mean
        by_feature = features.dropna(subset="known").groupBy("trait")
        effects = stage_as_parquet(
            by_feature.agg(
                F.count("*").alias("films"),
                F.sum(F.col("known") - mean).alias("excess"),
            )
        )
        if not variance:
            return cls(effects, mean, mean, [0.0] * len(KINDS))
        train_df = _film_effects(features.dropna(subset="known"), effects, mean)
        train_df = materialize(train_df.select("known", "effects")).withColumn(
            "features", array_to_vector("effects")
        )
        regression = LinearRegression(
            labelCol="known", regParam=RIDGE, solver="normal"
        ).fit(train_df)
        return cls(
            effects,
            mean,
            regression.intercept,
            regression.coefficients.toArray().tolist(),
        )

    def save(self, path: str) -> None:
        spark = self.effects.sparkSession
        params_df = create_local_df(
            spark, [(self.mean, self.intercept, self.coefficients)], _BLEND_SCHEMA
        )
        run_concurrently(
            spark,
            lambda: write_table(self.effects, f"{path}/effects"),
            lambda: write_table(params_df, f"{path}/blend"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        params = spark.read.schema(_BLEND_SCHEMA).parquet(f"{path}/blend").first()
        return cls(
            spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{path}/effects"), *params
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each film's ``predicted_rating``, clipped to the rating scale."""
        terms = [
            F.col("effects")[i] * coefficient
            for i, coefficient in enumerate(self.coefficients)
        ]
        prediction = F.least(
            F.greatest(sum(terms, F.lit(self.intercept)), F.lit(LOWEST)), F.lit(HIGHEST)
        )
        return _film_effects(features, self.effects, self.mean).select(
            "id", "split", prediction.alias("predicted_rating")
        )

    def evaluate(self, examples: DataFrame, predictions: DataFrame) -> DataFrame:
        """Compute the test-set RMSE of the model and of a baseline that always predicts the mean."""

        def rmse(prediction: Column) -> Column:
            return F.sqrt(F.avg(F.pow(prediction - F.col("rating"), 2)))

        return (
            examples.filter(F.col("split") == TEST)
            .join(predictions.drop("split"), "id")
            .agg(
                F.count("*").alias("test_films"),
                rmse(F.col("predicted_rating")).alias("rmse"),
                rmse(F.lit(self.mean)).alias("baseline_rmse"),
            )
        )

"""Cluster films into themes using spherical k-means on their TF-IDF vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelindex.runtime import cached, stage_as_parquet

NUM_THEMES = 20
# Training uses feature hashing so centroids have a fixed size. Similarities are computed on the unhashed terms.
NUM_FEATURES = 2**15
ITERATIONS = 10


def assign_themes(
    term_counts: DataFrame, n_themes: int = NUM_THEMES, seed: int = 0
) -> DataFrame:
    """Assign each film a zero-based ``cluster``. Fewer clusters are used if there are too few distinct vectors."""
    film_count = term_counts.count()
    if film_count == 0:
        return term_counts.select("id", F.lit(0).alias("cluster"))
    terms = F.flatten(
        F.transform(
            "counts",
            lambda entry: F.array_repeat(entry["term"], entry["tf"].cast("int")),
        )
    )
    hashing_tf = HashingTF(numFeatures=NUM_FEATURES, inputCol="terms", outputCol="tf")
    tf_df = hashing_tf.transform(term_counts.withColumn("terms", terms))
    doc_freq = tf_df.select(Summarizer.numNonZeros(F.col("tf"))).first()[0].toArray()
    idf = np.log1p(film_count / np.maximum(doc_freq, 1))
    tfidf_df = ElementwiseProduct(
        scalingVec=idf, inputCol="tf", outputCol="features"
    ).transform(tf_df)
    k_means = KMeans(
        k=n_themes,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=ITERATIONS,
        seed=seed,
        predictionCol="cluster",
    )
    with cached(tfidf_df.select("id", "features")) as vectors:
        return stage_as_parquet(
            k_means.fit(vectors).transform(vectors).select("id", "cluster")
        )


def tfidf_vectors(term_counts: DataFrame, themes: DataFrame) -> DataFrame:
    """Return each film's L2-normalized vector as (id, cluster, term, weight), weighting terms by tf * ln(1 + N / n)."""
    doc_freq = stage_as_parquet(
        term_counts.select(F.explode("counts.term").alias("term"))
        .groupBy("term")
        .count()
    )
    entries = (
        term_counts.join(themes, "id")
        .select("id", "cluster", F.inline("counts"))
        .join(doc_freq, "term")
    )
    weight = F.col("tf") * F.log1p(term_counts.count() / F.col("count"))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("id")))
    return entries.select("id", "cluster", "term", (weight / norm).alias("weight"))


def theme_centroids(vectors: DataFrame) -> DataFrame:
    """Return each cluster's L2-normalized centroid as (cluster, term, centre_weight)."""
    sums = stage_as_parquet(
        vectors.groupBy("cluster", "term").agg(F.sum("weight").alias("total"))
    )
    cluster_norms = sums.groupBy("cluster").agg(
        F.sqrt(F.sum(F.pow("total", 2))).alias("length")
    )
    centroid_weight = (F.col("total") / F.col("length")).alias("centre_weight")
    return sums.join(F.broadcast(cluster_norms), "cluster").select(
        "cluster", "term", centroid_weight
    )


def theme_similarities(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each film's cluster and its cosine ``similarity`` to that cluster's centroid."""
    by_film = vectors.join(centroids, ["cluster", "term"]).groupBy("id", "cluster")
    return by_film.agg(
        F.least(F.sum(F.col("weight") * F.col("centre_weight")), F.lit(1.0)).alias(
            "similarity"
        )
    )

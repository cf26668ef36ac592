"""Score predicted spans against annotations to evaluate a tagger on held-out documents before masking a corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _explode_spans(documents: DataFrame, is_found: bool) -> DataFrame:
    spans = documents.select("doc_id", F.explode("spans").alias("span"))
    spans = spans.select("doc_id", "span.kind", "span.start", "span.stop").dropna()
    return spans.filter(F.col("start") < F.col("stop")).withColumn(
        "is_found", F.lit(is_found)
    )


def score_spans(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Score predictions on the labelled documents. Both inputs have ``doc_id`` and ``spans`` (kind, start, stop).

    Returns one row per ``kind`` in either input:

    n_labelled, n_found, n_exact: counts of labelled spans, predicted spans, and exact matches on kind and boundaries
    precision, recall: exact matches as a fraction of predicted and labelled spans; null if the denominator is zero
    n_exposed: labelled spans with a character still visible after masking all predicted spans, regardless of kind

    Duplicate rows and spans count once, so the data per id in a task is bounded by its text. Rows with a null id are
    skipped, as are empty spans and spans with a null field. Null ``spans`` are treated as empty. Empty ``labels``
    produce no rows. Other columns are ignored, regardless of name.
    """
    predicted_spans = _explode_spans(
        predictions.join(labels.select("doc_id").distinct(), "doc_id", "left_semi"),
        is_found=True,
    )
    spans = predicted_spans.unionByName(_explode_spans(labels, is_found=False)).groupBy(
        "doc_id", "kind", "start", "stop"
    )
    spans = spans.agg(
        F.bool_or("is_found").alias("found"),
        F.bool_or(~F.col("is_found")).alias("labelled"),
    )

    # Gaps and islands: a new run begins when a span starts past the end of every earlier predicted span.
    # A labelled span is hidden if it lies within its run's masked range.
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("found"), "stop", "kind"
    )
    mask_stop = F.max(F.when(F.col("found"), F.col("stop")))
    continues_run = mask_stop.over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= F.col("start")
    runs = spans.withColumn("opens", ~continues_run.eqNullSafe(True)).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )
    is_hidden = mask_stop.over(Window.partitionBy("doc_id", "run")) >= F.col("stop")

    counts = (
        runs.withColumn("hidden", is_hidden.eqNullSafe(True))
        .groupBy("kind")
        .agg(
            F.count_if("labelled").alias("n_labelled"),
            F.count_if("found").alias("n_found"),
            F.count_if(F.col("labelled") & F.col("found")).alias("n_exact"),
            F.count_if(F.col("labelled") & ~F.col("hidden")).alias("n_exposed"),
        )
    )
    metrics = {
        "precision": F.try_divide("n_exact", "n_found"),
        "recall": F.try_divide("n_exact", "n_labelled"),
    }
    return counts.withColumns(metrics)

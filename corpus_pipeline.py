"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's full output, and the input table directory. Every stage except
the last returns rows from its input with all columns unchanged, regardless of column name. All stages process the
full text and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from reelindex.llm.corpus import store
from reelindex.llm.decontamination import drop_contaminated
from reelindex.llm.jaccard_join import drop_near_duplicates
from reelindex.llm.mixing import replicate_selected_documents
from reelindex.llm.quality import TRAINING_POLICY
from reelindex.llm.queries import (
    export_tokens,
    plan_mix,
    build_quality_ledger,
    read_benchmark,
    read_documents,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, offensive, null and empty texts per the training policy. Duplicate rows are kept."""
    return build_quality_ledger(docs, sf_dir).filter(docs, TRAINING_POLICY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates. Texts without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. Each row with words appears zero to three times."""
    pool, plan = plan_mix(docs)
    return replicate_selected_documents(docs, pool.select(plan))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a listing read back from those files.

    A null text is encoded as just the end-of-text token id.
    """
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next.

    Token files are written to ``<output_dir>/tokens``, or by default to a new subdirectory of the shared directory.
    """
    docs = read_documents(spark, sf_dir)
    *filters, (_, export) = STAGES
    for _, stage in filters:
        docs = store(stage(spark, docs, sf_dir))
    return store(export(spark, docs, sf_dir, output_dir))

"""Jobs that run each operator with production settings on a full table in ``source_dir``, usually ``documents``.

For operators that return rewritten text or token ids, the job reports a digest instead of the full output.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelindex.folders import Folder
from reelindex.llm.clustering import Clustering, quantize
from reelindex.llm.collocations import PhraseCounts, top_collocations
from reelindex.llm.decontamination import find_contamination
from reelindex.llm.jaccard_join import JaccardJoin
from reelindex.llm.language_id import LanguageModel
from reelindex.llm.line_dedup import remove_boilerplate
from reelindex.llm.mixing import MixPlan, SourcePool, word_count
from reelindex.llm.personal_data import PATTERNS, bootstrap_tagger, find_personal_data
from reelindex.llm.quality import (
    BASE_POLICY,
    STANDARD_POLICY,
    TRAINING_POLICY,
    QualityLedger,
)
from reelindex.llm.substring_dedup import remove_duplicate_passages
from reelindex.llm.suffix_dedup import remove_repeats
from reelindex.llm.token_counts import (
    PieceAutomaton,
    count_tokens,
    sentencepiece_vocabulary,
)
from reelindex.llm.token_files import TokenFiles
from reelindex.llm.word_lists import learn_word_list
from reelindex.runtime import resolve_job_dir, create_local_df

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def build_quality_ledger(documents: DataFrame, source_dir: str) -> QualityLedger:
    """Build the ledger for all quality rules, learning toxic words to flag from the ``labels`` table if it exists."""
    spark = documents.sparkSession
    source_folder = Folder(documents.sparkSession, source_dir)
    if not source_folder.exists("labels.parquet"):
        return QualityLedger.build(documents)
    labels = spark.read.parquet(f"{source_folder.path}/labels.parquet")
    return QualityLedger.build(
        documents, flagged_words=learn_word_list(documents, labels, "toxic")
    )


def plan_mix(documents: DataFrame) -> tuple[SourcePool, MixPlan]:
    """Plan the data mix by word count, weighting the ``source`` values 1, 2, 3, 1, ... in name order."""
    pool = SourcePool.of(documents, F.array("source"), word_count())
    return pool, pool.plan(dict(zip(pool.source_sizes(), cycle(SOURCE_WEIGHTS))))


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's start offset, token count and the CRC-32 of its token ids."""
    token_files = TokenFiles(
        documents.sparkSession,
        f"{resolve_job_dir(documents.sparkSession, output_dir)}/tokens",
    )
    tokens_df = token_files.write(
        documents, tokenizer_file(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT
    ).read(packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return (
        JaccardJoin.of(read_documents(spark, source_dir))
        .components()
        .drop("is_first", "key")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's main quality metrics, standard and training policy results, and failed rules."""
    ledger = build_quality_ledger(read_documents(spark, source_dir), source_dir)
    return ledger.entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~ledger.passes(BASE_POLICY)).alias("base_failed"),
        ledger.passes(STANDARD_POLICY).alias("kept"),
        ledger.passes(TRAINING_POLICY).alias("fit_for_training"),
        "failures",
        F.array_join(ledger.failed_rules(), ",").alias("failed_rules"),
    )


def quality_ablations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the documents and words the training policy would gain or lose by toggling each rule."""
    return build_quality_ledger(
        read_documents(spark, source_dir), source_dir
    ).ablations(TRAINING_POLICY)


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each document for ``benchmark`` contamination, reporting the matched items and matched token count."""
    contamination_df = find_contamination(
        read_documents(spark, source_dir), read_benchmark(spark, source_dir)
    )
    item_ids = F.array_distinct("overlaps.item_id")
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.size(item_ids).cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("overlaps.matched_tokens"))
        .cast("long")
        .alias("matched_tokens"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("items"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with its source's size and target."""
    pool, plan = plan_mix(read_documents(spark, source_dir))
    rows = [
        ([source], size, plan.targets[source])
        for source, size in pool.source_sizes().items()
    ]
    sources_df = create_local_df(
        spark,
        rows,
        StructType.fromDDL("pattern array<string>, source_size long, target double"),
    )
    n_copies = F.size("picks").cast("long")
    selection_df = pool.select(plan).join(F.broadcast(sources_df), "pattern")
    return selection_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_copies * F.col("size")).alias("taken"),
        n_copies.alias("copies"),
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 400-byte substrings that are repeated in the corpus and summarize the result per document.

    ``n_shared_bytes`` also measures shorter overlaps, which are kept: 256-byte substrings found in another document.
    """
    return remove_repeats(read_documents(spark, source_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_shared_bytes",
    )


def word_piece_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word-piece tokenization with a 32,000-piece vocabulary."""
    vocabulary = sentencepiece_vocabulary(
        tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(
        read_documents(spark, source_dir), PieceAutomaton.build(vocabulary)
    )


def token_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as byte-level BPE ids to ``<output_dir>/tokens``, and list its documents from those files."""
    return export_tokens(read_documents(spark, source_dir), output_dir, tokenizer_dir)


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove boilerplate lines, those shared by ten or more sources, from each document."""
    return remove_boilerplate(read_documents(spark, source_dir)).drop("removed_lines")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. The 25% ``held_out`` split is excluded from training."""
    documents = read_documents(spark, source_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.train(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def seen_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 13-word sequences that also occur in a document with a smaller id and summarize each document."""
    deduplicated_df = remove_duplicate_passages(read_documents(spark, source_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive bigrams and trigrams among those occurring at least ten times."""
    return top_collocations(PhraseCounts.of(read_documents(spark, source_dir)))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, plus counts and a digest of the pattern matches only."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    documents = read_documents(spark, source_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    counts = [
        (F.size(pattern_spans) - F.size(F.array_remove(pattern_spans.kind, kind))).cast(
            "long"
        )
        for kind in PATTERNS
    ]
    return find_personal_data(documents, bootstrap_tagger(documents)).select(
        "doc_id",
        *(
            count.alias(f"n_{kind}")
            for kind, count in zip(PATTERNS, counts, strict=True)
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the valid 64-dimensional vectors in ``embeddings`` with k-means (k=8, ten iterations)."""
    embeddings = spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet")
    clustering = Clustering.fit(
        quantize(embeddings, dimensions=64), clusters=8, rounds=10, seed=3
    )
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # Safe to broadcast: the summary has one row for each of the eight clusters.
    clusters = F.broadcast(clustering.summary().withColumn("centroid_sha256", digest))
    return clustering.members.join(clusters, "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "n_compared",
    )

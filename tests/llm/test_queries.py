"""End-to-end tests of the jobs and the pipeline, using the sample tables and small inline datasets."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelindex.llm import queries, sql
from reelindex.llm.quality import STANDARD_POLICY, TRAINING_POLICY
from reelindex.llm.token_files import TokenFiles
from tests.llm import plain
from tests.llm.corpora import (
    make_arrow_table,
    replace_words,
    make_corpus_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.tables import assert_same_rows, load, collect_rows


def write_corpus(folder, rows, benchmark_rows=()) -> str:
    pq.write_table(make_arrow_table(rows), folder / "documents.parquet")
    pq.write_table(
        make_arrow_table(benchmark_rows).rename_columns({"doc_id": "item_id"}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file(queries.TOKENIZER_FILE))


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "boilerplate_lines",
        "seen_passages",
        "phrase_collocations",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(getattr(sql, name.upper())))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


def test_quality_verdicts_match_labels(spark, sample_dir):
    verdicts = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, sample_dir))
    }
    for document in load(sample_dir, "documents"):
        metrics = plain.base_measurements(document["text"])
        failed = metrics[0] < 20 or 100 * metrics[-1] > 30 * metrics[0]
        assert tuple(verdicts[document["doc_id"]].values())[1:7] == (*metrics, failed)
    labelled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in load(sample_dir, "labels")
    ]
    assert not any(row["kept"] for row in verdicts.values() if row["base_failed"])
    assert (
        fmean(
            row["kept"]
            for is_good, row in labelled_verdicts
            if is_good and not row["base_failed"]
        )
        > 0.99
    )
    assert (
        fmean(row["kept"] for is_good, row in labelled_verdicts if not is_good) < 0.05
    )


def test_quality_filter_drops_toxic_english_and_keeps_clean_documents(
    spark, sample_dir
):
    filtered_df = corpus_pipeline.filter_quality(
        spark, queries.read_documents(spark, sample_dir), sample_dir
    )
    retained_ids = {row.doc_id for row in filtered_df.collect()}
    verdicts = collect_rows(queries.quality_verdicts(spark, sample_dir))
    assert retained_ids == {
        row["doc_id"] for row in verdicts if row["fit_for_training"]
    }

    english_ids = {
        document["doc_id"]
        for document in load(sample_dir, "documents")
        if document["lang"] == "en"
    }
    is_toxic = {label["doc_id"]: label["toxic"] for label in load(sample_dir, "labels")}
    well_formed_ids = {
        row["doc_id"] for row in verdicts if row["kept"]
    } & is_toxic.keys()
    assert all(
        doc_id in retained_ids for doc_id in well_formed_ids if not is_toxic[doc_id]
    )
    assert (
        fmean(
            doc_id in retained_ids
            for doc_id in well_formed_ids & english_ids
            if is_toxic[doc_id]
        )
        < 0.2
    )


def test_quality_filter_drops_held_out_toxic_documents_across_languages(
    spark, data_dir, tmp_path
):
    source_dir = f"{data_dir}/sf0.1"
    documents_df = queries.read_documents(spark, source_dir)
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet")
    labelled_df = documents_df.join(labels_df, "doc_id").selectExpr(
        "*", "pmod(xxhash64(text), 4) = 0 AS held_out"
    )
    labelled_df.filter("NOT held_out").select(labels_df.columns).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    ledger = queries.build_quality_ledger(documents_df, str(tmp_path))
    verdicts_df = ledger.entries.filter(ledger.passes(STANDARD_POLICY)).withColumn(
        "kept", ledger.passes(TRAINING_POLICY)
    )
    rows = (
        labelled_df.filter("held_out")
        .join(verdicts_df, "doc_id")
        .select("lang", "toxic", "kept")
        .collect()
    )
    assert fmean(row.kept for row in rows if not row.toxic) > 0.998
    assert fmean(row.kept for row in rows if row.toxic and row.lang == "en") < 0.02
    assert fmean(row.kept for row in rows if row.toxic and row.lang != "en") < 0.2


def test_quality_filter_keeps_benign_mentions_of_toxic_words(spark, sample_dir):
    mentions = ["Dostoevsky wrote The Idiot.", "The loser of the match plays again."]
    benign_df = make_corpus_df(
        spark,
        [
            (-i, f"{make_random_text(i, 300)} {text}")
            for i, text in enumerate(mentions, 1)
        ],
    )
    documents_df = queries.read_documents(spark, sample_dir).unionByName(
        benign_df, allowMissingColumns=True
    )
    assert (
        corpus_pipeline.filter_quality(spark, documents_df, sample_dir)
        .filter("doc_id < 0")
        .count()
        == 2
    )


def test_ablations_count_documents_rejected_by_only_one_rule(spark, tmp_path):
    rows = enumerate(
        [
            make_random_text(0, 30),
            make_random_text(1, 5),
            make_random_text(2, 5).upper(),
            make_random_text(3, 30).upper(),
        ]
    )
    result_df = (
        queries.quality_ablations(spark, write_corpus(tmp_path, rows))
        .filter("n_failed > 0")
        .drop("implies")
    )
    assert_same_rows(
        result_df, [("too_short", True, 2, 1, 5), ("shouting", True, 2, 1, 30)]
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [item["text"].casefold() for item in load(sample_dir, "benchmark")]
    expected = [
        (d["doc_id"],)
        for d in load(sample_dir, "documents")
        if any(i in d["text"].casefold() for i in items)
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_overlaps(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id"),
        expected,
    )


def test_detects_language_of_held_out_documents(spark, sample_dir):
    lang_by_id = {
        document["doc_id"]: document["lang"]
        for document in load(sample_dir, "documents")
    }
    rows = collect_rows(queries.document_languages(spark, sample_dir))
    assert {row["doc_id"] for row in rows if row["held_out"]} == {
        i for i in lang_by_id if zlib.crc32(b"%d" % i) % 4 == 2
    }
    assert (
        fmean(
            row["lang_pred"] == lang_by_id[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        > 0.97
    )


def test_source_mix_applies_weights_and_caps_upsampling_at_3x(spark, tmp_path):
    sources = ["B"] * 80 + ["a"] * 15 + ["é"] * 2 + [None] * 13
    rows = [
        (doc_id, make_random_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    mix_df = queries.source_mix(spark, write_corpus(tmp_path, [*rows, (-1, None, "é")]))
    expected = [(800, 295.0, 290), (150, 450.0, 450), (20, 60.0, 60), (130, 295.0, 290)]
    assert_same_rows(mix_df.groupBy("source_size", "target").sum("taken"), expected)


def test_checksums_match_retained_bytes_and_token_ids(spark, tmp_path, tokenizer):
    rows = [
        (1, None),
        (2, f"<{make_random_text(0, 90)}>"),
        (3, f"[{make_random_text(0, 90)}]"),
    ]
    source_dir = write_corpus(tmp_path, rows)
    size = len(make_random_text(0, 90).encode())
    deduplicated_rows = [
        (1, 0, 0, 0, b""),
        (2, size + 2, size, 1, b"<>"),
        (3, size + 2, size, 1, b"[]"),
    ]
    digest_rows = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest(), row[2])
        for row in deduplicated_rows
    ]
    assert_same_rows(queries.repeated_bytes(spark, source_dir), digest_rows)

    ids = [[*tokenizer.encode(text or "").ids, 2] for _, text in rows]
    checksums = [
        zlib.crc32(b"".join(token.to_bytes(4, "little") for token in doc_tokens))
        for doc_tokens in ids
    ]
    expected = zip(
        [1, 2, 3],
        [0, *accumulate(map(len, ids))],
        map(len, ids),
        checksums,
        strict=False,
    )
    assert_same_rows(queries.token_export(spark, source_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.benchmark_overlaps,
        queries.source_mix,
        queries.repeated_bytes,
        queries.word_piece_counts,
        queries.token_export,
        queries.boilerplate_lines,
        queries.document_languages,
        queries.seen_passages,
        queries.phrase_collocations,
        queries.personal_data_spans,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []


def test_pipeline_applies_all_stages(spark, tmp_path, out, tokenizer):
    clean_rows = [
        (doc_id, make_random_text(doc_id, 50), "big" if doc_id < 8 else "small")
        for doc_id in range(9)
    ]
    rejected_texts = [
        None,
        "too short",
        make_random_text(20, 50).upper(),
        replace_words(make_random_text(0, 50), [0]),
        f"{make_random_text(21, 40)} {make_random_text(99, 20)}",
    ]
    rows = [
        *clean_rows,
        clean_rows[8],
        *((doc_id, text, "small") for doc_id, text in enumerate(rejected_texts, 100)),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [(1, make_random_text(99, 20))]), out
    )

    copy_counts = Counter(row.doc_id for row in result_df.collect())
    assert (
        copy_counts.pop(8) == 3
        and list(copy_counts.values()) == [1] * 6
        and max(copy_counts) < 8
    )
    for row in TokenFiles(spark, f"{out}/tokens").read().collect():
        assert tokenizer.decode(row.ids[:-1]) == clean_rows[row.doc_id][1]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_filter_edge_case_rows_without_modifying_them(spark, tmp_path, stage):
    documents_df = make_corpus_df(spark, make_edge_case_documents())
    filtered_df = stage(
        spark, documents_df, write_corpus(tmp_path, [], [(1, make_random_text(1, 20))])
    )
    assert filtered_df.dtypes == documents_df.dtypes
    assert set() < set(filtered_df.collect()) < set(documents_df.collect())


def test_write_tokens_writes_all_edge_case_rows(spark, tmp_path, tokenizer):
    written_df = corpus_pipeline.write_tokens(
        spark, make_corpus_df(spark, make_edge_case_documents()), str(tmp_path)
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids) + 1)
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(written_df.select("doc_id", "n_tokens"), expected)

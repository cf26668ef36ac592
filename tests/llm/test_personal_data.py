"""Tests for PII detection. All addresses, numbers and keys are synthetic."""

import hashlib
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelindex.llm import crf, queries
from reelindex.llm.char_lstm import CharLstm
from reelindex.llm.personal_data import PATTERNS, bootstrap_tagger, find_personal_data
from reelindex.llm.span_tagger import (
    OVERLAP,
    PAD,
    STRIDE,
    SpanTagger,
    to_single_byte_texts,
)
from reelindex.llm.texts import Texts
from reelindex.llm.training import TrainingConfig
from tests.llm import plain
from tests.llm.corpora import make_corpus_df, make_edge_case_documents, make_random_text
from tests.support.tables import assert_same_rows, load, collect_rows

WINDOW = STRIDE + OVERLAP
FRAGMENTS = [
    "a@b.c",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "x",
    "é",
    "😀",
    "0",
    "255",
    "256",
    "1.2.",
    "4111111111111111",
    "\n",
]
PII_MISSED_BY_PATTERNS = {
    "jane.doe [at] example.org": "email",
    "jdoe(at)example.com": "email",
    "2001:0db8:85a3:0000:0000:8a2e:0370:7334": "ip",
    "4111 1111 1111 1112": "card",
    "(415) 555-0132": "phone",
    "415-555-0132": "phone",
    "9fceb02d0ae598e95dc970b74767f19372d61af8": "key",
}
NON_PII_SAMPLES = [
    "1984",
    "3.14",
    "2021-07-10",
    "12:30",
    "$1,299.00",
    "example.org",
    "42%",
    "2.7.18",
]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return bootstrap_tagger(queries.read_documents(spark, sample_dir))


def reference_scores(network: CharLstm, symbols: list[int]) -> np.ndarray:
    def iter_hidden_states(direction: int, sequence: list[int]):
        hidden_state = cell_state = np.zeros(network.output.shape[2])
        for symbol in sequence:
            *gates, candidate = (
                network.cell[direction]
                @ [*hidden_state, *network.embedding[:, symbol], 1]
            ).reshape(3, -1)
            input_gate, output_gate = (np.clip(0.5 + gate / 4, 0, 1) for gate in gates)
            cell_state = (1 - input_gate) * cell_state + input_gate * np.clip(
                candidate, -1, 1
            )
            yield (hidden_state := output_gate * cell_state)

    state_pairs = zip(
        iter_hidden_states(0, symbols),
        list(iter_hidden_states(1, symbols[::-1]))[::-1],
        strict=True,
    )
    return np.array(
        [
            network.output[0] @ forward
            + network.output[1] @ backward
            + network.bias[:, 0]
            for forward, backward in state_pairs
        ]
    )


def reference_tags(network: CharLstm, text: str) -> list[int]:
    """Score overlapping windows sequentially, then run Viterbi decoding over the full text."""
    symbols = [character.encode()[0] for character in text]
    scores = {}
    for start in range(0, len(symbols), STRIDE):
        for offset, emissions in enumerate(
            reference_scores(network, [*symbols[start:], *[PAD] * WINDOW][:WINDOW])
        ):
            blend_weight = (offset + 1) / (OVERLAP + 1)
            scores[start + offset] = blend_weight * emissions + (
                1 - blend_weight
            ) * scores.get(start + offset, emissions)
    transitions, paths = crf.constrain_transitions(network.transitions), [
        (0, [crf.OUTSIDE])
    ]
    for pos in range(len(symbols)):
        paths = [
            max(
                (total + transitions[path[-1], tag] + score, [*path, tag])
                for total, path in paths
            )
            for tag, score in enumerate(scores[pos])
        ]
    return max(
        (total + transitions[path[-1], crf.OUTSIDE], path) for total, path in paths
    )[1][1:]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=400)
def test_pattern_spans_match_backtracking_reference(texts):
    batch = to_single_byte_texts(Texts.of(pa.array(texts, pa.string())))
    for kind, pattern in PATTERNS.items():
        spans_with_offsets = [
            (offset, span)
            for text, offset in zip(texts, batch.offsets)
            for span in plain.find_pattern_spans(text)
        ]
        expected = [
            (offset + start, offset + stop)
            for offset, (span_kind, start, stop) in spans_with_offsets
            if span_kind == kind
        ]
        assert list(zip(*pattern.find(batch), strict=True)) == expected


def test_backpropagation_agrees_with_finite_differences_over_all_paths():
    rng = np.random.default_rng(0)
    network = CharLstm.random(3, 3, rng, np.float64)
    symbols = np.array([[48, 64, 97, 46], [97, 97, 32, 49]]).T
    tags = np.array([[0, 1, 2, 2], [2, 0, 1, 1]]).T

    def compute_loss() -> float:
        scores = network.scores(symbols)
        transitions = crf.constrain_transitions(network.transitions)

        def score_path(path, sequence_idx: int) -> float:
            return scores[range(4), path, sequence_idx].sum() + sum(
                transitions[pair] for pair in pairwise(path)
            )

        paths = list(product(range(3), repeat=4))
        return (
            sum(
                np.logaddexp.reduce([score_path(p, i) for p in paths])
                - score_path(tags[:, i], i)
                for i in (0, 1)
            )
            / 8
        )

    for weights, gradient in zip(
        network.weights(), network.gradients(symbols, tags), strict=True
    ):
        direction = rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


@pytest.mark.parametrize("outside_share", [0.2, 0.5, 0.7])
def test_spans_match_reference_viterbi_decoding(monkeypatch, outside_share):
    monkeypatch.setattr("reelindex.llm.char_lstm.SEQUENCES_PER_PASS", 3)
    rng = np.random.default_rng(1)
    network = CharLstm.random(4, 5, rng)
    network.output[:] *= 6
    network.transitions[:] = rng.normal(0, 0.3, (5, 5))
    texts = [
        make_random_text(size, 300, "a1@.é😀")[:size]
        for size in (1100, 0, 1, STRIDE - 1, STRIDE, WINDOW, 2 * STRIDE + 1)
    ]
    scores = reference_scores(
        network, [character.encode()[0] for character in texts[0]]
    )
    network.bias[crf.OUTSIDE] = np.quantile(
        scores[:, 1:].max(axis=1) - scores[:, crf.OUTSIDE], outside_share
    )
    actual = SpanTagger(("x", "y"), network).find(
        to_single_byte_texts(Texts.of(pa.array(texts)))
    )
    expected = crf.tags_to_spans(
        np.array([tag for text in texts for tag in reference_tags(network, text)])
    )
    assert len(expected[0]) > 5 and np.array_equal(actual, expected)


def test_tagger_learns_custom_entity_type_and_detects_spans_across_windows(spark):
    def make_labelled_row(seed: int, span_length: int) -> tuple:
        prefix = make_random_text(seed, seed % 30)
        spans = [
            ("code", len(prefix) + 1, len(prefix) + 1 + span_length),
            ("other", 0, 3),
            (None, 0, 3),
            None,
        ]
        return f"{prefix} {'7' * span_length} {make_random_text(-seed, 9)}", spans

    rows = [make_labelled_row(seed, 5 + seed % 60) for seed in range(1, 120)] + [
        (None, None),
        ("", None),
        ("x", []),
    ]
    schema = "text string, spans array<struct<kind: string, start: long, stop: long>>"
    config = TrainingConfig(hidden=4, warm_up_steps=40, batch_size=8)
    code_tagger = SpanTagger.train(
        spark.createDataFrame(rows, schema), ["code"], config
    )
    text, [(_, start, stop), *_] = make_labelled_row(999, 1000)
    assert_same_rows(
        find_personal_data(make_corpus_df(spark, [(1, text)]), code_tagger),
        [(1, [("code", start, stop, False)])],
    )


def test_saved_tagger_round_trips_and_cannot_be_overwritten(spark, out):
    original = SpanTagger(("x", "é"), CharLstm.random(4, 5, np.random.default_rng(0)))
    original.save(spark, out)
    loaded = SpanTagger.load(spark, out)
    assert loaded.kinds == original.kinds
    for weights, expected in zip(
        loaded.network.weights(), original.network.weights(), strict=True
    ):
        np.testing.assert_array_equal(weights, expected, strict=True)
    with pytest.raises(FileExistsError):
        loaded.save(spark, out)


def test_tagger_masks_pii_missed_by_patterns_and_ignores_non_pii(spark, tagger):
    cases = [
        (value, make_random_text(seed, seed))
        for value in [*PII_MISSED_BY_PATTERNS, *NON_PII_SAMPLES]
        for seed in range(1, 31)
    ]
    rows = [
        (doc_id, f"{prefix} {value} {make_random_text(0, 20)}")
        for doc_id, (value, prefix) in enumerate(cases)
    ]
    masked_rows = collect_rows(
        find_personal_data(make_corpus_df(spark, rows), tagger, mask=True).orderBy(
            "doc_id"
        )
    )
    for values in (PII_MISSED_BY_PATTERNS, NON_PII_SAMPLES):
        placeholders = {
            value: f"<{kind.upper()}>" for value, kind in PII_MISSED_BY_PATTERNS.items()
        }
        is_correct = [
            row["text"]
            == f"{prefix} {placeholders.get(value, value)} {make_random_text(0, 20)}"
            for (value, prefix), row in zip(cases, masked_rows, strict=True)
            if value in values
        ]
        assert fmean(is_correct) > 0.9


def test_detection_and_masking_handle_edge_cases(spark, tagger):
    masked_by_text = {
        "😀é a@b.co, 10.0.0.1 and 300.0.0.1": "😀é <EMAIL>, <IP> and 300.0.0.1",
        "+1.222.233.244 é 4111-1111-1111-1111@x.org": "<PHONE> é <EMAIL>",
        "a@b.co+49 30 1234567": "<EMAIL><PHONE>",
        f"{'x' * 10**5} {'1' * 10**4} a@b.co": f"{'x' * 10**5} {'1' * 10**4} <EMAIL>",
    }
    rows = make_edge_case_documents() + list(enumerate(masked_by_text, 100)) * 2
    pattern_spans = [
        [
            (*span, True)
            for span in plain.find_pattern_spans(text and text.replace("xx", "  "))
        ]
        for _, text in rows
    ]
    expected = [
        (doc_id, spans, masked_by_text.get(text, text))
        for (doc_id, text), spans in zip(rows, pattern_spans, strict=True)
    ]
    assert_same_rows(
        find_personal_data(make_corpus_df(spark, rows), None, mask=True), expected
    )
    tagged_df = find_personal_data(make_corpus_df(spark, rows), tagger).selectExpr(
        "doc_id", "filter(spans, it -> it.by_pattern)"
    )
    assert_same_rows(tagged_df, [row[:2] for row in expected])


def test_job_reports_all_pattern_matches_with_few_false_positives_on_prose(
    spark, sample_dir, tagger, monkeypatch
):
    monkeypatch.setattr(queries, "bootstrap_tagger", lambda documents: tagger)
    results_by_doc_id = {
        row.pop("doc_id"): row
        for row in collect_rows(queries.personal_data_spans(spark, sample_dir))
    }
    documents = load(sample_dir, "documents")
    for document in documents:
        spans, (*report, reported_spans) = (
            plain.find_pattern_spans(document["text"]),
            results_by_doc_id[document["doc_id"]].values(),
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert report == [
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in reported_spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert (
        fmean(
            not results_by_doc_id[d["doc_id"]]["spans"]
            for d in documents
            if not any(map(str.isdigit, d["text"]))
        )
        > 0.995
    )

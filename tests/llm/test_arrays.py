import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelindex.llm.arrays import span_coverage_mask, merge_spans, window_minima
from reelindex.llm.tasks import text_batches
from reelindex.llm.texts import Texts
from tests.llm import plain

TEXTS = st.lists(st.none() | st.text("ab \n\té\x00Z", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_spans_and_hashes_match_reference_tokenizer(strings):
    texts = Texts.of(pa.array(["skipped", *strings], pa.string())[1:])
    spans = texts.words()
    expected = [word.encode() for text in strings for word in plain.words(text)]
    assert texts.slices(spans.starts, spans.stops).to_pylist() == expected
    assert spans.counts.tolist() == [len(plain.words(text)) for text in strings]
    hashes = texts.hashes(spans).tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_whitespace_normalization_preserves_words(strings):
    texts = Texts.of(pa.array(strings, pa.string())).single_spaced()
    expected = [
        "".join(f"{word} " for word in plain.words(text)).encode() for text in strings
    ]
    assert texts.slices(texts.offsets[:-1], texts.offsets[1:]).to_pylist() == expected


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_window_minima(values, width):
    assert window_minima(np.array(values), width).tolist() == [
        min(window) for window in plain.windows(values, width)
    ]


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=8))
def test_merge_spans_returns_maximal_runs(spans):
    expected_mask = [
        any(start <= pos < stop for start, stop in spans) for pos in range(30)
    ]
    starts, stops = merge_spans(*np.array(spans, np.int64).reshape(-1, 2).T)
    assert list(zip(starts, stops, strict=True)) == plain.runs(expected_mask)
    assert span_coverage_mask(starts, stops, 30).tolist() == expected_mask


def test_text_batches_limit_size_without_splitting_texts():
    strings = ["a" * 40, None, "b" * 500, "", *["c" * 30] * 9]
    batches = [
        batch["text"].to_pylist()
        for batch in text_batches(iter([pa.record_batch({"text": strings})]), 100)
    ]
    assert sum(batches, []) == strings
    assert all(sum(len(text or "") for text in batch[1:]) <= 100 for batch in batches)

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelindex.llm.collocations import (
    PhraseCounts,
    top_collocations,
    with_min_split_score,
)
from reelindex.llm.transducer import NO_LABEL, CountTransducer, dictionary_encode
from tests.llm import plain
from tests.llm.corpora import make_corpus_df, make_edge_case_documents, make_random_text
from tests.support.tables import assert_same_rows

WORDS = st.sampled_from(
    [b"", b"a", b"a\x00", b"ab", b"long words", b"long word", b"\xff"]
)
NGRAMS = st.lists(st.lists(WORDS, min_size=1, max_size=3).map(tuple), max_size=25)


def build_transducer(ngrams) -> CountTransducer:
    symbols, _ = dictionary_encode(
        pa.array([word for ngram in ngrams for word in ngram], pa.binary())
    )
    labels = [
        [*map(symbols.to_pylist().index, ngram), NO_LABEL, NO_LABEL][:3]
        for ngram in ngrams
    ]
    return CountTransducer.count(symbols, np.array(labels, np.int32).reshape(-1, 3).T)


def transducer_to_dict(transducer: CountTransducer) -> dict[tuple, int]:
    symbols = transducer.symbols.to_pylist()
    counts = {}
    for labels, weights in map(transducer.paths, (1, 2, 3)):
        counts |= {
            tuple(symbols[i] for i in path): count
            for path, count in zip(labels.T, weights[-1], strict=True)
        }
    return counts


def prefix_counts(ngrams) -> Counter:
    return Counter(
        ngram[:size] for ngram in ngrams for size in range(1, len(ngram) + 1)
    )


@given(NGRAMS, NGRAMS)
@settings(deadline=None)
def test_union_composition_and_pruning_match_counters(left, right):
    a = build_transducer(left)
    b = CountTransducer.from_bytes(build_transducer(right).to_bytes())
    merged = CountTransducer.union([a, b])
    assert transducer_to_dict(merged) == prefix_counts(left + right)
    assert transducer_to_dict(merged.at_least(3)) == {
        ngram: n for ngram, n in prefix_counts(left + right).items() if n >= 3
    }
    assert transducer_to_dict(a.compose(b)) == {
        ngram: prefix_counts(right)[ngram] for ngram in prefix_counts(left)
    }


@given(NGRAMS, st.sets(st.tuples(WORDS, WORDS, WORDS), max_size=6).map(sorted))
@settings(deadline=None)
def test_each_shard_contains_its_key_range_and_full_prefix_counts(ngrams, boundaries):
    columns = [
        pa.array([boundary[pos] for boundary in boundaries], pa.binary())
        for pos in range(3)
    ]
    shards = {
        shard_id: transducer_to_dict(shard)
        for shard_id, shard in build_transducer(ngrams).split(columns)
    }
    for shard_id in range(len(boundaries) + 1):
        boundary_prefixes = prefix_counts(boundaries[:shard_id][-1:])
        assert shards.get(shard_id, {}) == {
            ngram: count
            for ngram, count in prefix_counts(ngrams).items()
            if sum(boundary < ngram for boundary in boundaries) == shard_id
            or ngram in boundary_prefixes
        }


def test_equivalent_states_are_merged():
    transducer = build_transducer(
        [
            (bytes([first]), b"of", last)
            for first in range(50)
            for last in (b"it", b"us")
        ]
    )
    assert [len(layer.arcs) for layer in transducer.layers] == [50, 1, 2]


def test_counts_ngrams_too_long_for_one_sort_key():
    symbols, _ = dictionary_encode(pa.array([f"{i:04}" for i in range(3000)]))
    ngrams = np.random.default_rng(0).integers(3000, size=(7, 5000), dtype=np.int32)
    labels, weights = CountTransducer.count(symbols, np.hstack([ngrams, ngrams])).paths(
        7
    )
    assert labels.T.tolist() == sorted(ngrams.T.tolist()) and set(weights[-1]) == {2}


def make_repetitive_documents(num_documents: int) -> list[tuple]:
    """Generate documents from a small vocabulary to produce many frequent phrases and tied scores."""
    rng = random.Random(0)
    words = [
        "the",
        "The",
        "of",
        "New York",
        "new york CITY",
        "É",
        "é",
        "😀",
        "�",
        "a\x00",
        "0",
        "1",
        "x" * 200,
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
        "\xa0",
        "-",
    ]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(90))
        )
        for _ in range(num_documents)
    ]
    languages = ["en", "en", "en", "", "the", "und", None]
    return [
        (doc_id, text.rstrip(), None, rng.choice(languages))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "limit", "layout"),
    [
        (3, 10, 2000, {}),
        (3, 2, 2, {"shard_bytes": 2**15, "fan_out": 3}),
        (4, 3, 50, {}),
    ],
)
def test_top_collocations_match_brute_force(spark, max_words, min_count, limit, layout):
    rows = make_repetitive_documents(300) + [
        (*row, None, None) for row in make_edge_case_documents()
    ]
    counts = PhraseCounts.of(
        make_corpus_df(spark, rows), max_words, min_count, **layout
    )
    expected = plain.collocations(
        [(text, lang) for _, text, _, lang in rows], max_words, min_count, limit
    )
    assert (
        counts.ranges.count > layout.get("fan_out", 2) ** 2
        and len({row[0] for row in expected}) == 4
    )
    assert_same_rows(top_collocations(counts, limit), expected)


def test_skewed_bigram_is_distributed_across_shards(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 40).replace(" ", " of the "), None, "en")
        for doc_id in range(200)
    ]
    counts = PhraseCounts.of(make_corpus_df(spark, rows), min_count=1)
    shards = [
        CountTransducer.from_bytes(bytes(row.counts)) for row in counts.table.collect()
    ]
    sizes = [shard.paths(4)[0].shape[1] for shard in shards]
    assert max(sizes) < sum(sizes) / 5


def test_scores_are_exact_beyond_64_bits_and_use_first_minimum_split(spark):
    a, part_count = 10**15 + 1, 3 * 10**15 + 2
    rows = [
        ("en", "x y z", a, 10**17, [(part_count, a), (a, part_count)]),
        ("en", "x y", a, 10**17, [(a, a + 1)]),
    ]
    schema = "lang string, phrase string, a long, n long, cuts array<struct<l: long, r: long>>"
    scored_df = with_min_split_score(spark.createDataFrame(rows, schema)).select(
        "l", "score"
    )
    assert_same_rows(scored_df, [(part_count, 10**6 * a // part_count), (a, 999_999)])

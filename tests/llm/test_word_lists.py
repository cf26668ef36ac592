import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelindex.llm.word_lists import count_listed_words, learn_word_list, word_hashes
from tests.llm.corpora import (
    replace_words,
    make_corpus_df,
    make_edge_case_documents,
    make_random_text,
)

# Synthetic toxic words, not taken from any real language.
TOXIC_WORDS = ("zorblé", "quux")
CLEAN_DOCS = [
    (doc_id, f"the {make_random_text(doc_id, 30)}") for doc_id in range(100, 300)
]
TOXIC_DOCS = [
    (doc_id, f"The «Zorblé» {make_random_text(doc_id, 30)} quux!")
    for doc_id in range(300, 310)
]


def create_labels_df(spark, toxic_docs, clean_docs, extra_labels=()):
    rows = [
        *((row[0], 1) for row in toxic_docs),
        *((row[0], 0) for row in clean_docs),
        *extra_labels,
    ]
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@given(st.lists(st.none() | st.text("aAbéÉ́…1 '\n😀", max_size=12), max_size=5))
@settings(deadline=None)
def test_counts_whole_words_case_insensitively(texts):
    word_list = ["a", "ab", "é"]
    expected = [
        sum(
            word in word_list
            for word in regex.findall(r"[\pL\pM]+", (text or "").lower())
        )
        for text in texts
    ]
    hashes, _ = word_hashes(pa.array(word_list))
    assert (
        count_listed_words(pa.array(texts, pa.string()), np.unique(hashes)).tolist()
        == expected
    )


def test_learns_only_discriminative_words(spark):
    duplicates = [(doc_id, TOXIC_DOCS[0][1]) for doc_id in range(400, 420)]
    documents_df = make_corpus_df(
        spark, [*CLEAN_DOCS, *TOXIC_DOCS, *duplicates, *make_edge_case_documents()]
    )
    labels_df = create_labels_df(
        spark,
        [*TOXIC_DOCS, *duplicates],
        [*CLEAN_DOCS, *make_edge_case_documents()],
        [(300, 0), (301, 1), (302, None), (999, 1)],
    )
    assert learn_word_list(documents_df, labels_df, "toxic") == tuple(
        sorted(TOXIC_WORDS)
    )


def test_near_duplicates_of_flagged_document_add_no_words(spark):
    near_duplicates = [
        (1000 + pos, replace_words(make_random_text(1, 500), [pos]))
        for pos in range(60)
    ]
    word_list = learn_word_list(
        make_corpus_df(spark, [*CLEAN_DOCS, *TOXIC_DOCS, *near_duplicates]),
        create_labels_df(spark, [*TOXIC_DOCS, *near_duplicates], CLEAN_DOCS),
        "toxic",
    )
    assert set(word_list) == set(TOXIC_WORDS)


def test_learns_all_discriminative_words_without_per_document_limit(spark):
    toxic_words = make_random_text(1, 40).split()
    toxic_docs = [
        (seed, " ".join(random.Random(seed).sample(toxic_words, len(toxic_words))))
        for seed in range(5)
    ]
    assert set(
        learn_word_list(
            make_corpus_df(spark, [*CLEAN_DOCS, *toxic_docs]),
            create_labels_df(spark, toxic_docs, CLEAN_DOCS),
            "toxic",
        )
    ) == set(toxic_words)


@pytest.mark.parametrize(
    ("flagged", "others"), [(TOXIC_DOCS, []), ([], CLEAN_DOCS), ([], [])]
)
def test_word_list_is_empty_when_a_label_class_is_missing(spark, flagged, others):
    assert (
        learn_word_list(
            make_corpus_df(spark, [*CLEAN_DOCS, *TOXIC_DOCS]),
            create_labels_df(spark, flagged, others),
            "toxic",
        )
        == ()
    )

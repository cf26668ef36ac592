import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from reelindex.llm.queries import PIECE_MODEL_FILE, tokenizer_file
from reelindex.llm.texts import Texts
from reelindex.llm.token_counts import (
    PieceAutomaton,
    count_tokens,
    sentencepiece_vocabulary,
)
from tests.llm import plain
from tests.llm.corpora import make_corpus_df, make_edge_case_documents, make_random_text
from tests.support.tables import assert_same_rows

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4)
)


def counts(vocabulary, words: list[str]) -> list[int]:
    texts = Texts.of(pa.array([" ".join(words)]))
    return PieceAutomaton.build(vocabulary).count(texts, texts.words()).tolist()


@given(
    st.sets(PIECES, max_size=30),
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
@settings(deadline=None, max_examples=300)
def test_counts_match_backtracking_reference_for_any_vocabulary(vocabulary, words):
    assert counts(vocabulary, words) == [
        plain.count_word_pieces(word, vocabulary) for word in words
    ]


def test_counts_match_wordpiece_tokenizer():
    vocabulary = sentencepiece_vocabulary(tokenizer_file(PIECE_MODEL_FILE))
    words = make_random_text(0, 2000).split()
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate({"[UNK]", *vocabulary})}
    )
    assert counts(vocabulary, words) == [len(model.tokenize(word)) for word in words]


def test_aggregates_token_counts_per_document(spark):
    rows = make_edge_case_documents()
    vocabulary = set(sentencepiece_vocabulary(tokenizer_file(PIECE_MODEL_FILE)))
    doc_counts = [
        (
            doc_id,
            [plain.count_word_pieces(word, vocabulary) for word in plain.words(text)],
        )
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(piece_counts),
            sum(piece_counts) + piece_counts.count(0),
            piece_counts.count(0),
        )
        for doc_id, piece_counts in doc_counts
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(
        count_tokens(make_corpus_df(spark, rows), PieceAutomaton.build(vocabulary)),
        expected,
    )

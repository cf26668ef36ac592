from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelindex.llm import encoding
from reelindex.llm.queries import TOKENIZER_FILE, tokenizer_file
from reelindex.llm.texts import Texts
from reelindex.llm.token_files import Shard, TokenFiles
from tests.llm.corpora import make_corpus_df, make_edge_case_documents, make_random_text
from tests.support.tables import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \t\n\r\x1c\x7f\x85\xa0  ​　aZé7.,'—😀",
    "  ",
    "'s",
    " 'll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return encoding.Encoder(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode(encoder: encoding.Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encode(encoder, texts) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoding_matches_each_tokenizer_when_word_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 10)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = encoding.Encoder(tokenizer.to_str())
    for text in (
        make_random_text(0, 30),
        make_random_text(1, 30).upper(),
        make_random_text(0, 40),
    ):
        assert encode(encoder, [text]) == [encode_token_ids(tokenizer, text)]


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_contain_all_documents_in_order(
    spark, tokenizer, tmp_path, end_id, dtype
):
    rows = make_edge_case_documents()[:-1]
    corpus_dir = tmp_path / "a corpus"
    files = TokenFiles(spark, str(corpus_dir)).write(
        make_corpus_df(spark, rows), tokenizer_file(TOKENIZER_FILE), end_id, 30_000
    )
    # Simulate an orphaned file from a failed task attempt.
    (corpus_dir / "shard-0000000-lost.tokens").write_bytes(b"\x01")

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    ids = [[*encode_token_ids(tokenizer, text), end_id] for _, text in rows]
    starts = [0, *accumulate(map(len, ids))]
    assert_same_rows(
        files.read(),
        zip([row[0] for row in rows], starts, map(len, ids), ids, strict=False),
    )

    manifest = collect_rows(files.manifest().orderBy("shard"))
    shard_tokens = [
        np.memmap(corpus_dir / f"{entry['name']}.tokens", dtype, "r")
        for entry in manifest
    ]
    assert len(manifest) > 3 and np.concatenate(shard_tokens).tolist() == sum(ids, [])
    assert (
        Shard.open(files.uri, manifest[2]["name"], dtype)[1].tolist()
        == ids[manifest[2]["document_base"] + 1]
    )


def test_write_raises_if_corpus_exists(spark, out):
    files = TokenFiles(spark, out).write(
        make_corpus_df(spark, []), tokenizer_file(TOKENIZER_FILE), 2
    )
    assert files.read().isEmpty() and not list(Path(out).glob("*.tokens"))
    with pytest.raises(FileExistsError):
        files.write(
            make_corpus_df(spark, [(1, "text")]), tokenizer_file(TOKENIZER_FILE), 2
        )


def test_duplicate_rows_are_spread_across_shards(spark, out):
    rows = [(1, "first"), *[(2, "again")] * 1000, (3, "last")]
    files = TokenFiles(spark, out).write(
        make_corpus_df(spark, rows, 12), tokenizer_file(TOKENIZER_FILE), end_id=2
    )
    assert (
        max(shard.n_documents for shard in files.manifest().collect()) < len(rows) / 2
    )
    assert_same_rows(
        files.read().select("doc_id", "start"),
        [(row[0], 2 * i) for i, row in enumerate(rows)],
    )


def test_consecutive_long_documents_are_sharded_by_byte_size(spark, tokenizer, out):
    rows = [
        (doc_id, make_random_text(doc_id, 2000 if 500 <= doc_id < 540 else 2))
        for doc_id in range(2000)
    ]
    files = TokenFiles(spark, out).write(
        make_corpus_df(spark, rows), tokenizer_file(TOKENIZER_FILE), 2, 60_000
    )
    shard_sizes = [shard.n_tokens for shard in files.manifest().collect()]
    assert max(shard_sizes) < sum(shard_sizes) / 4
    assert_same_rows(
        files.read().select("doc_id", "ids"),
        [(i, [*encode_token_ids(tokenizer, text), 2]) for i, text in rows],
    )


def test_batch_without_documents_writes_nothing(spark, tokenizer, out, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (doc_id, make_random_text(0, 500) if doc_id == 7 else None)
        for doc_id in range(40)
    ]
    files = TokenFiles(spark, out).write(
        make_corpus_df(spark, rows), tokenizer_file(TOKENIZER_FILE), end_id=2
    )
    assert_same_rows(
        files.read().select("doc_id", "ids"),
        [(i, [*encode_token_ids(tokenizer, text), 2]) for i, text in rows],
    )

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelindex.llm.suffix_dedup import (
    _extend_matches,
    _reduce_skewed_groups,
    remove_matches,
    remove_repeats,
)
from reelindex.llm.suffix_index import Sampling, SuffixIndex
from reelindex.operators.ordering import union_all
from tests.llm import plain
from tests.llm.corpora import make_corpus_df, make_edge_case_documents, make_random_text
from tests.support.tables import assert_same_rows


def test_removed_bytes_match_brute_force_reference(spark):
    at_threshold = make_random_text(60, 99, "abcdefg")[:400]
    below_threshold = make_random_text(61, 99, "abcdefg")[:399]
    split_text = make_random_text(62, 99, "abcdefg")
    min_removed_cases = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    min_match_cases = [
        f"{delimiter}{make_random_text(size, 99, 'abcdefg')[:size]}{delimiter}"
        for size in (255, 256)
        for delimiter in "<>"
    ]
    rows = make_edge_case_documents() + list(
        enumerate(
            [*min_match_cases, make_random_text(63, 60) * 2, *min_removed_cases], 100
        )
    )
    expected = plain.remove_repeated_spans(rows, 400, 256)
    assert [row[-1] for row in expected[-12:-3]] == [
        0,
        0,
        256,
        256,
        0,
        400,
        400,
        399,
        399,
    ]
    assert [row[2] for row in expected[-7:]] == [400, 400, 0, 0, 0, 0, 0]
    assert_same_rows(remove_repeats(make_corpus_df(spark, rows)), expected)


@pytest.mark.parametrize(
    ("max_group", "min_match"), [(2, 22), (10_000, 22), (10_000, 30)]
)
def test_skewed_groups_of_partial_matches_are_resolved_exactly(
    spark, max_group, min_match
):
    rng = random.Random(0)
    phrases = ["".join(rng.choices("ab\x00", k=rng.randint(3, 14))) for _ in range(7)]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randint(1, 9))))
        for doc_id in range(150)
    ]
    rows += [
        (200, "xyz" * 60),
        (201, "0123456789" * 20),
        (202, "0123456789" * 2 + "0123"),
    ]
    result_df = remove_repeats(
        make_corpus_df(spark, rows),
        Sampling(min_match, head_bytes=8),
        30,
        batches=1,
        max_group=max_group,
    )
    assert_same_rows(result_df, plain.remove_repeated_spans(rows, 30, min_match))


@st.composite
def piece_shapes(draw) -> dict:
    """Generate the byte context around a suffix, with 11-byte short windows and 13-byte long windows."""
    lead = draw(st.integers(0, 3))
    n_short, n_long = draw(
        st.tuples(st.integers(0, lead + 1), st.integers(0, lead + 1)).filter(any)
    )
    size = max(n_short + 10, (n_long + 12) * (n_long > 0))
    nonzero_positions = draw(st.sets(st.integers(0, 15), max_size=2))
    context = bytes(pos in nonzero_positions for pos in range(size))
    return {"lead": lead, "n_short": n_short, "n_long": n_long, "context": context}


@given(
    st.lists(
        st.tuples(
            piece_shapes(),
            st.lists(st.sampled_from([1, 2, None]), min_size=1, max_size=3),
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_bucket_spans_match_pairwise_window_comparison(shapes):
    def get_windows(piece: dict, count_key: str, length: int) -> set[tuple]:
        return {
            (piece["lead"] - offset, piece["context"][offset : offset + length])
            for offset in range(piece[count_key])
        }

    pieces = [
        shape | {"doc_id": doc_id, "start": 0}
        for shape, ids in shapes
        for doc_id in ids
    ]
    expected = []
    for count_key, length, is_long in (("n_short", 11, False), ("n_long", 13, True)):
        for piece in (piece for piece in pieces if piece["doc_id"]):
            candidates = [
                other
                for other in pieces
                if other is not piece
                and (is_long or other["doc_id"] != piece["doc_id"])
            ]
            shared_windows = get_windows(piece, count_key, length) & set().union(
                *(get_windows(other, count_key, length) for other in candidates)
            )
            if starts := [piece["lead"] - lead for lead, _ in shared_windows]:
                expected.append(
                    (piece["doc_id"], min(starts), max(starts) + length, is_long)
                )
    bucket = pa.Table.from_pylist(
        pieces, pa.Table.from_pylist([pieces[0] | {"doc_id": 0}]).schema
    )
    actual = zip(
        *(
            column.tolist()
            for column in _extend_matches(bucket, Sampling(11, head_bytes=8), 13)
        ),
        strict=True,
    )
    assert sorted(span for span in actual if span[0]) == sorted(expected)


def test_duplicates_of_one_passage_are_spread_across_partitions(
    spark, many_blocks, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    context = F.when(F.col("id") > 0, b"a" * 30).otherwise(b"a" * 29 + b"b")
    pieces_df = spark.range(700).select(
        "id", F.lit(0), F.lit(0), F.lit(0), F.lit(1), context
    )
    pieces_df = pieces_df.toDF(
        "doc_id", "start", "lead", "n_short", "n_long", "context"
    )
    _, [resolved_df] = _reduce_skewed_groups(
        pieces_df, Sampling(min_match=30, head_bytes=8), min_removed=30, max_group=2
    )
    assert_same_rows(resolved_df, [(doc_id, 0, 30, True) for doc_id in range(1, 700)])
    assert (
        max(
            row["count"]
            for row in resolved_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )


def test_equal_size_levels_merge_and_persist_after_reopening(spark, out):
    batches = [
        [
            (
                doc_id,
                f"{make_random_text(doc_id, 20)} {make_random_text(70 + doc_id % 4, 20)}",
            )
        ]
        for doc_id in range(6)
    ]
    sampling = Sampling(min_match=60, head_bytes=16)
    level_sizes = []
    match_dfs = []
    for batch in batches:
        index = SuffixIndex(spark, out, shards=2, sampling=sampling)
        match_dfs.append(index.add(make_corpus_df(spark, batch)))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]
    assert [{row.doc_id for row in df.collect()} for df in match_dfs] == [set()] * 4 + [
        {0, 4},
        {1, 5},
    ]
    rows = sum(batches, [])
    result_df = remove_matches(
        make_corpus_df(spark, rows), union_all(match_dfs), sampling, min_removed=60
    )
    assert_same_rows(result_df, plain.remove_repeated_spans(rows, 60, 60))


def test_levels_are_sorted_and_scanned_without_a_shuffle(spark, out, capsys):
    index = SuffixIndex(
        spark, out, shards=2, sampling=Sampling(min_match=60, head_bytes=16)
    )
    for doc_id in range(3):
        index.add(make_corpus_df(spark, [(doc_id, make_random_text(doc_id, 200))]))
    assert {level_dir.name for level_dir in Path(out).glob("level-*")} == {
        level.name for level in index.levels
    }
    for file in Path(out).glob("level-*/*.parquet"):
        heads = pq.read_table(file)["head"].to_pylist()
        assert heads == sorted(heads)
    index._merge_scan(*index.levels).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan

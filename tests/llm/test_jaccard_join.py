import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelindex.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    replace_words,
    make_corpus_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.tables import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def make_skewed_documents() -> list[tuple]:
    """Generate a large near-duplicate cluster, a long chain, truncated copies and boilerplate-heavy documents."""
    rng = random.Random(0)
    article = make_random_text(20, 120)
    boilerplate = make_random_text(21, 60)
    chain_words = make_random_text(22, 400).split()
    texts = [
        replace_words(article, rng.sample(range(120), rng.randint(1, 3)))
        for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(article.split()[:length]) for length in range(60, 120, 7)]
    texts += [
        f"{boilerplate} {make_random_text(100 + i, rng.randint(1, 25))}"
        for i in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_components_and_links_match_brute_force(spark):
    # A Jaccard similarity of 36/45 is exactly at the threshold; 36/46 is just below it.
    boundary_rows = [
        (50, make_random_text(30, 40)),
        (51, make_random_text(30, 49)),
        (52, make_random_text(31, 40)),
        (53, make_random_text(31, 50)),
    ]
    rows = make_edge_case_documents() + boundary_rows + make_skewed_documents()
    join = JaccardJoin.of(make_corpus_df(spark, rows))
    expected = plain.components(rows)
    assert {(51, 45, 50, 2), (53, 46, 53, 1)} <= set(expected)
    assert_same_rows(join.components().select(*RESULT_COLUMNS), expected)

    shingle_sets = [plain.shingles(text) for _, text in rows]
    doc_shingles = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    ]
    canonical_ids = {
        shingles: min(
            {doc_id for doc_id, other in doc_shingles if other == shingles} - {None},
            default=None,
        )
        for shingles in shingle_sets
    }
    near_duplicate_pairs = {
        frozenset((shingle_sets[a], shingle_sets[b]))
        for a, b in plain.find_similar_pairs(rows)
        if shingle_sets[a] != shingle_sets[b]
    }
    expected_links = [
        (
            *sorted((canonical_ids[a], canonical_ids[b])),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in near_duplicate_pairs
    ]
    assert_same_rows(join.links(), expected_links)
    assert_same_rows(
        join.copies(),
        [
            (doc_id, canonical_ids[shingles] if shingles else doc_id)
            for doc_id, shingles in doc_shingles
        ],
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 60), (2, 100)])
def test_custom_shingle_width_and_threshold_on_small_vocabulary(spark, width, percent):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnopqrstuvw", k=rng.randint(0, 9))))
        for doc_id in range(250)
    ]
    components_df = JaccardJoin.of(
        make_corpus_df(spark, rows), width, percent
    ).components()
    assert_same_rows(
        components_df.select(*RESULT_COLUMNS), plain.components(rows, width, percent)
    )


def test_templated_pages_are_pruned_before_verification_and_compared_in_tiles(
    spark, many_blocks, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("reelindex.llm.jaccard_join.TILE", 16)
    rng = random.Random(0)
    candidate_counts = []
    original_verify = JaccardJoin._verify
    pages = [
        " ".join(
            f"{make_random_text(slot, 9)} {rng.choice('abc')}" for slot in range(20)
        )
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            [*pages, *(replace_words(page, [50, 100, 150]) for page in pages[:20])]
        )
    )

    def count_and_verify(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    join = JaccardJoin.of(make_corpus_df(spark, rows))
    assert_same_rows(join.components().select(*RESULT_COLUMNS), plain.components(rows))
    assert candidate_counts[-1] < len(rows)

    hot_key_df = spark.range(200).selectExpr(
        "id AS node", "id AS label", "0 AS token", "9 AS size", "9 AS rest"
    )
    signatures_df = hot_key_df.select(
        "node", F.array_repeat(F.lit(0), 16).alias("signature")
    )
    pairs_df = replace(join, signatures=signatures_df)._feasible_pairs(
        hot_key_df, hot_key_df
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 200 * 199
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    article = make_random_text(1, 100)
    expected = [(3, article), (3, make_random_text(2, 9)), (4, None), (5, "")]
    rows = [(None, article), (7, replace_words(article, [0])), (3, article), *expected]
    assert_same_rows(
        drop_near_duplicates(make_corpus_df(spark, rows)),
        make_corpus_df(spark, expected),
    )

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelindex.llm.corpus import store
from reelindex.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm import plain
from tests.llm.corpora import (
    replace_words,
    make_corpus_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.tables import assert_same_rows

QUESTION = make_random_text(40, 40)


def make_benchmark_df(spark, items):
    return make_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10_000])
def test_contamination_matches_brute_force_alignment(spark, max_broadcast_seeds):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, make_random_text(1, 30)),
        (3, make_random_text(41, 9)),
        (4, make_random_text(42, 6)),
    ]
    items += [(5, None), (6, ""), (7, "la " * 20)]
    words = QUESTION.split()
    item_variants = [
        QUESTION,
        QUESTION.upper().replace(" ", ",\n"),
        " ".join(words[:13]),
        " ".join(words[-13:]),
        " ".join(words[10:22]),
        replace_words(QUESTION, range(0, 40, 5)),
        replace_words(QUESTION, range(0, 40, 3)),
        " ".join([*words[:20], "inserted", *words[20:]]),
        make_random_text(41, 9),
        make_random_text(41, 8),
        make_random_text(42, 6),
    ]
    texts = item_variants + [
        f"{make_random_text(50, 25)} {text} {make_random_text(51, 25)}"
        for text in item_variants
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 100))
    result_df = find_contamination(
        make_corpus_df(spark, rows),
        make_benchmark_df(spark, items),
        max_broadcast_seeds=max_broadcast_seeds,
    )
    expected = [
        (doc_id, sorted({i for i, item in items if plain.overlaps(text, item)}))
        for doc_id, text in rows
    ]
    assert [bool(ids) for _, ids in expected[-11:]] == [1, 1, 1, 1, 0, 1, 0, 1, 1, 0, 1]
    assert_same_rows(
        result_df.select("doc_id", F.array_distinct("overlaps.item_id")), expected
    )


def test_detects_item_with_any_three_substitutions(spark):
    item = make_random_text(43, 16)
    rows = list(
        enumerate(
            f"{make_random_text(50, 5)} {replace_words(item, positions)}"
            for positions in combinations(range(16), 3)
        )
    )
    result_df = find_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, [(9, item)])
    )
    assert result_df.where("contaminated").count() == len(rows)
    assert_same_rows(
        result_df.where("doc_id = 0").select("overlaps"), [([(9, 8, 20, 13, 16)],)]
    )


def test_detects_short_items_and_items_in_unsegmented_scripts(spark):
    chinese = "下列哪一种气体在地球大气中所占的比例最高？"
    items = [
        (1, "What is the capital of France?"),
        (2, chinese),
        (3, "Define entropy."),
    ]
    texts = [
        "what is the capital of france",
        "What is the capital of Spain?",
        f"第三题{chinese.replace('地球', '火星')}答案",
    ]
    rows = list(enumerate([*texts, "Now define: ENTROPY!", "entropy define"]))
    result_df = find_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items)
    ).select("doc_id", "overlaps.item_id")
    assert_same_rows(result_df, [(0, [1]), (1, []), (2, [2]), (3, [3]), (4, [])])
    assert_same_rows(
        result_df,
        [
            (doc_id, [i for i, item in items if plain.overlaps(text, item)])
            for doc_id, text in rows
        ],
    )


def test_repetitive_text_yields_one_overlap_without_python_udfs(spark, monkeypatch):
    plans = []

    def capture_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr("reelindex.llm.decontamination.store", capture_plan_and_store)
    result_df = find_contamination(
        make_corpus_df(spark, [(1, "0 " * 100_000)]),
        make_benchmark_df(spark, [(9, "0 " * 800)]),
    )
    assert_same_rows(result_df.select("overlaps"), [([(9, 0, 99_999, 800, 800)],)])
    assert not re.search("Python|InArrow|InPandas", "".join(plans))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [
        (1, make_random_text(1, 50)),
        (1, make_random_text(1, 50)),
        (None, make_random_text(2, 50)),
        (2, None),
    ]
    documents_df = make_corpus_df(spark, [*clean_rows, (1, QUESTION), (None, QUESTION)])
    assert_same_rows(
        drop_contaminated(documents_df, make_benchmark_df(spark, [(None, QUESTION)])),
        make_corpus_df(spark, clean_rows),
    )
    assert_same_rows(
        drop_contaminated(documents_df, make_benchmark_df(spark, [])), documents_df
    )

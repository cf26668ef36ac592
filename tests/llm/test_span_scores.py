import random

from reelindex.llm.span_scores import score_spans
from tests.support.tables import assert_same_rows

SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, stop: long>>, kind string"


def make_random_rows(seed: int, n_documents: int) -> list[tuple]:
    def make_span() -> tuple:
        start = rng.randrange(12)
        return rng.choice(["email", "phone", None]), start, start + rng.randrange(4)

    rng = random.Random(seed)
    rows = [
        (doc_id, [None, *(make_span() for _ in range(rng.randrange(9)))], "clash")
        for doc_id in range(n_documents)
    ]
    return [*rows, *rows[:5], (None, [("ip", 0, 3)], None), (-1, None, None)]


def reference_scores(
    predicted_rows: list[tuple], labelled_rows: list[tuple]
) -> list[tuple]:
    def get_valid_spans(rows: list[tuple]) -> set[tuple]:
        candidates = {
            (doc_id, *span)
            for doc_id, spans, _ in rows
            for span in spans or []
            if span and doc_id in labelled_ids
        }
        return {span for span in candidates if None not in span and span[2] < span[3]}

    def get_char_positions(doc_id: int, _: str, start: int, stop: int) -> set[tuple]:
        return {(doc_id, pos) for pos in range(start, stop)}

    labelled_ids = {doc_id for doc_id, *_ in labelled_rows}
    scores = []
    masked_positions = set().union(
        *(get_char_positions(*span) for span in get_valid_spans(predicted_rows))
    )
    for kind in ("email", "phone"):
        predicted, labelled = (
            {span for span in get_valid_spans(rows) if span[1] == kind}
            for rows in (predicted_rows, labelled_rows)
        )
        n_exact = len(predicted & labelled)
        n_exposed = sum(
            not get_char_positions(*span) <= masked_positions for span in labelled
        )
        scores.append(
            (
                kind,
                len(labelled),
                len(predicted),
                n_exact,
                n_exposed,
                n_exact / len(predicted),
                n_exact / len(labelled),
            )
        )
    return scores


def test_scores_match_character_level_reference(spark):
    predicted_rows = make_random_rows(0, 300)
    labelled_rows = make_random_rows(1, 250)
    dfs = [
        spark.createDataFrame(rows, SCHEMA)
        for rows in (predicted_rows, labelled_rows, [])
    ]
    assert_same_rows(
        score_spans(*dfs[:2]), reference_scores(predicted_rows, labelled_rows)
    )
    assert score_spans(dfs[0], dfs[2]).isEmpty()


def test_adjacent_spans_jointly_mask_longer_span(spark):
    predicted_df = spark.createDataFrame(
        [(1, [("key", 0, 4), ("key", 4, 9), ("key", 10, 12)], None)], SCHEMA
    )
    labelled_df = spark.createDataFrame(
        [(1, [("card", 0, 9), ("ip", 8, 11)], None)], SCHEMA
    )
    expected = [
        ("key", 0, 3, 0, 0, 0.0, None),
        ("card", 1, 0, 0, 0, None, 0.0),
        ("ip", 1, 0, 0, 1, None, 0.0),
    ]
    assert_same_rows(score_spans(predicted_df, labelled_df), expected)

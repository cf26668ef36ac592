"""Tests for compacting large change sets into a snapshot."""

import pytest

from reelindex.schemas import STRING, build_schema
from reelindex.sinks.keyed_table import DELETED, KeyedTable
from tests.support.shuffles import shuffles
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("key", [["id"], ["id", "part"]])
@pytest.mark.parametrize("is_filter_full", [False, True])
def test_unchanged_rows_are_not_shuffled(
    spark, out, set_conf, monkeypatch, key, is_filter_full
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    if is_filter_full:
        monkeypatch.setattr("reelindex.operators.key_filter.FILTER_WORDS", 128)

    def make_df(start: int, end: int, text: str):
        return spark.range(start, end).selectExpr(
            "string(id) AS id", "'a' AS part", f"'{text}' AS text"
        )

    table = KeyedTable(
        spark, out, build_schema(id=STRING, part=STRING, text=STRING), key
    )
    table.replace(make_df(0, 20_000, "old"))
    with shuffles(spark) as shuffle_metrics:
        table.merge(
            make_df(15_000, 21_000, "new").selectExpr(
                "*", f"int(id) < 16000 AS {DELETED}"
            )
        )
    assert_same_rows(
        table.read(), make_df(0, 15_000, "old").union(make_df(16_000, 21_000, "new"))
    )
    assert is_filter_full or max(shuffle_metrics.rows) <= 6000


def test_repeated_large_merge_shuffles_only_keys(spark, out):
    def make_df(count: int, version: int):
        expr = f"array_join(transform(sequence(1, 8), n -> sha2(concat_ws(' ', id, n, {version}), 512)), '') AS text"
        return spark.range(count).selectExpr("string(id) AS id", expr)

    table = KeyedTable(spark, out, build_schema(id=STRING, text=STRING), ["id"])
    table.replace(make_df(10, 0))
    table.merge(make_df(3010, 1), compact=False)
    with shuffles(spark) as shuffle_metrics:
        table.merge(make_df(3000, 2))
    assert_same_rows(
        table.read(), make_df(3000, 2).union(make_df(3010, 1).filter("int(id) >= 3000"))
    )
    assert shuffle_metrics.bytes < 3000 * 1024 / 4

from datetime import UTC, datetime

import pytest
from hypothesis import strategies as st

from reelindex.plans import documents, sync
from reelindex.sources.marks import parse_mark
from tests.support.tables import assert_same_rows, timestamp_at, write_tables

WATERMARKS = {
    "film_work": timestamp_at(0),
    "person": timestamp_at(0),
    "genre": timestamp_at(0),
}


def make_film(film_id, updated_at, title=None):
    return {"id": film_id, "title": title, "updated_at": updated_at}


@pytest.fixture
def small_dir(tmp_path):
    return write_tables(
        tmp_path / "source",
        film_work=[
            make_film("before", timestamp_at(-5)),
            make_film("on", timestamp_at(0)),
            make_film("after", timestamp_at(1e-6)),
            make_film("undated", None),
        ],
        person=[("without films", "Ann", timestamp_at(9))],
        genre=[("undated", "Drama", None)],
    )


@pytest.mark.parametrize(
    ("text", "microsecond"),
    [
        ("2021-06-16 23:00:00.000 +0300", 0),
        ("2021-06-16 20:00:00.318204+00:00", 318204),
        ("2021-06-16 14:15:00.5-05:45", 500000),
        ("2021-06-16 22:00:00+02", 0),
        ("2021-06-16T20:00:00.1234567Z", 123456),
    ],
)
def test_parses_valid_watermarks(text, microsecond):
    assert parse_mark(text) == datetime(2021, 6, 16, 20, 0, 0, microsecond, UTC)


@pytest.mark.parametrize(
    "text",
    [None, "", "soon", "2021-06-16", "2021-06-16 20:00:00", "2021-13-01 20:00:00Z"],
)
def test_returns_none_for_invalid_watermarks(text):
    assert parse_mark(text) is None


def test_repair_jobs_are_idempotent(spark, awkward_dir, out):
    assert sync.patch_person_names(spark, awkward_dir, out).count() > 0
    assert sync.patch_person_names(spark, awkward_dir, out).count() == 0
    assert sync.sync_deletes(spark, awkward_dir, out).filter("rebuilt").count() > 0
    assert_same_rows(spark.read.parquet(f"{out}/removed"), [("gone",)])
    assert sync.sync_deletes(spark, awkward_dir, out).filter("rebuilt").count() == 0
    assert spark.read.parquet(f"{out}/removed").count() == 0


EDITS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(list(WATERMARKS)), st.sampled_from("abcd"), st.text(max_size=3)
    ),
    min_size=1,
)

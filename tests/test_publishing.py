"""Tests for the sync service against a failing endpoint. The endpoints are fakes and open no ports."""

import json

import pytest

from reelindex.plans.sync import sync_to_endpoint
from tests.support.tables import assert_same_rows, timestamp_at, write_tables

WATERMARKS = {"film_work": timestamp_at(0)}


@pytest.fixture
def source(tmp_path):
    films = [
        {"id": film_id, "title": title, "updated_at": timestamp_at(5)}
        for film_id, title in (("a", "A"), ("b", None))
    ]
    return write_tables(tmp_path / "source", film_work=films)


@pytest.fixture
def events(tmp_path):
    """Create a log file where tasks record each request and each wait."""
    (tmp_path / "events").touch()
    return tmp_path / "events"


def test_dry_run_sends_all_documents_in_second_cycle(spark, source):
    sent_df = sync_to_endpoint(spark, source)
    assert_same_rows(
        sent_df.select("cycle", "id", "status", "sends"),
        [(2, "a", 201, 2), (2, "b", 400, 1)],
    )

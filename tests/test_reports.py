from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from reelindex.plans import reports
from reelindex.schemas import ENTITIES, ROLES
from tests.support.plain_text import ReferenceAnalyzer, tokens
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    load,
    collect_rows,
    write_tables,
)


def test_people_per_genre_is_within_five_percent(spark, source_dir):
    genres_by_film = defaultdict(set)
    people = defaultdict(set)
    for genre_link in load(source_dir, "genre_film_work"):
        genres_by_film[genre_link["film_work_id"]].add(genre_link["genre_id"])
    for credit in load(source_dir, "person_film_work"):
        if credit["role"] in ROLES and None not in credit.values():
            for genre in genres_by_film[credit["film_work_id"]] - {None}:
                people[genre, credit["role"]].add(credit["person_id"])
                people[genre, "all"].add(credit["person_id"])
    rows = reports.approx_people_per_genre(spark, source_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(people)
    for genre, role, estimate in rows:
        assert abs(estimate - len(people[genre, role])) <= max(
            2, 0.05 * len(people[genre, role])
        )


def test_delay_percentiles_are_within_rank_tolerance(spark, source_dir):
    daily_delays = defaultdict(dict)
    for event in load(source_dir, "change_feed"):
        if event["entity"] in ENTITIES and event["updated_at"]:
            delay = (event["received_at"] - event["updated_at"]) // timedelta(
                microseconds=1
            )
            daily_delays[event["entity"], event["received_at"].date()][
                event["change_id"]
            ] = delay
    rows = collect_rows(reports.approx_delay_percentiles(spark, source_dir))
    assert len(rows) == len(daily_delays)
    for row in rows:
        delays = sorted(daily_delays[row["entity"], row["received_day"]].values())
        assert row["notices"] == len(delays)
        for percent in (50, 95, 99):
            estimate = row[f"p{percent}_micros"]
            rank = percent / 100 * len(delays)
            tolerance = 0.002 * len(delays) + 1
            assert estimate in delays
            assert (
                bisect_left(delays, estimate) + 1 - tolerance
                <= rank
                <= bisect_right(delays, estimate) + tolerance
            )


def test_delay_percentiles_are_exact_beyond_double_precision(spark, tmp_path):
    year_one = datetime(1, 1, 2, tzinfo=UTC)
    events = [
        (i, "person", "p", year_one, timestamp_at(0) + timedelta(microseconds=i))
        for i in range(1, 101)
    ]
    source = write_tables(tmp_path, change_feed=[*events, (0, "genre", *events[0][2:])])
    base_delay = (timestamp_at(0) - year_one) // timedelta(microseconds=1)
    expected = [
        ("person", 100, base_delay + 50, base_delay + 95, base_delay + 99),
        ("genre", 1, *[base_delay + 1] * 3),
    ]
    assert_same_rows(
        reports.approx_delay_percentiles(spark, source).drop("received_day"), expected
    )


def test_frequent_tokens(spark, source_dir):
    analyzer = ReferenceAnalyzer(source_dir)
    texts = [
        film[field]
        for film in load(source_dir, "film_work")
        for field in ("title", "description")
    ]
    counts = Counter(
        token
        for text in texts
        for token in tokens(text)
        if not analyzer.is_stop_word(token)
    )
    total = counts.total()
    expected = [
        (token, count, total)
        for token, count in counts.items()
        if count * 1000 >= total
    ]
    assert_same_rows(reports.approx_frequent_tokens(spark, source_dir), expected)

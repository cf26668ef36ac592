"""Validate each search job against a brute-force comparison of all request-document pairs."""

import math
from collections import defaultdict
from functools import cache
from statistics import fmean

import numpy as np
import pytest
from reelindex.plans import search
from reelindex.schemas import NAME_LIST_COLUMNS, PEOPLE_LIST_COLUMNS
from tests.support.plain_text import ReferenceAnalyzer, ReferenceBM25Ranker, tokens
from tests.support.tables import assert_same_rows, load, write_tables


def load_search_requests(source_dir, kind):
    return [
        request
        for request in load(source_dir, "search_requests")
        if request["kind"] == kind
    ]


def get_request_document_pairs(source_dir, kind):
    documents = load(source_dir, "movie_index")
    return [
        (request, document)
        for request in load_search_requests(source_dir, kind)
        for document in documents
    ]


def get_finite_ratings(documents):
    return [
        d["imdb_rating"]
        for d in documents
        if d["imdb_rating"] is not None and math.isfinite(d["imdb_rating"])
    ]


def get_ranked_hits(source_dir, kind):
    """Yield each request with all its (document, score) hits, sorted by descending BM25 score."""
    ranker = ReferenceBM25Ranker(source_dir)
    documents = {d["id"]: d for d in load(source_dir, "movie_index")}
    for request in load_search_requests(source_dir, kind):
        yield request, [
            (documents[film_id], score)
            for film_id, score in ranker.hits(request["query_text"])
        ]


def passes_filters(request, document):
    genre_filter, low, high = (
        request["field_values"],
        request["min_rating"],
        request["max_rating"],
    )
    if genre_filter and not (set(genre_filter) & set(document["genres"] or [])) - {
        None
    }:
        return False
    if low is None and high is None:
        return True
    low, high = np.float32(-np.inf if low is None else low), np.float32(
        np.inf if high is None else high
    )
    return any(
        low <= np.float32(rating) <= high for rating in get_finite_ratings([document])
    )


@cache
def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_text_search(spark, source_dir):
    expected = [
        (request["search_id"], rank, document["id"], score)
        for request, hits in get_ranked_hits(source_dir, "text")
        for rank, (document, score) in enumerate(hits[:10], 1)
    ]
    assert_same_rows(search.text_search(spark, source_dir), expected)


def test_filtered_search(spark, source_dir):
    expected = []
    for request, hits in get_ranked_hits(source_dir, "filtered"):
        matches = [
            (document["id"], score)
            for document, score in hits
            if passes_filters(request, document)
        ]
        expected += [
            (request["search_id"], rank, *hit, len(matches))
            for rank, hit in enumerate(matches[:10], 1)
        ]
    assert_same_rows(search.filtered_search(spark, source_dir), expected)


def test_search_facets(spark, source_dir):
    facets = defaultdict(list)
    for request, hits in get_ranked_hits(source_dir, "text"):
        for document, _ in hits:
            for genre in set(document["genres"] or []) - {None}:
                facets[request["search_id"], genre].append(document)
    ratings_by_facet = {key: get_finite_ratings(hits) for key, hits in facets.items()}
    expected = [
        (*key, len(facets[key]), len(r), fmean(r) if r else None)
        for key, r in ratings_by_facet.items()
    ]
    assert_same_rows(search.search_facets(spark, source_dir), expected)


def test_phrase_search(spark, source_dir):
    get_terms_by_position = cache(ReferenceAnalyzer(source_dir).positioned)
    expected = []
    for request, document in get_request_document_pairs(source_dir, "phrase"):
        phrase = get_terms_by_position(request["query_text"])
        for field in ("title", "description") if phrase else ():
            field_terms, first_pos = get_terms_by_position(document[field]), min(phrase)
            count = sum(
                all(
                    field_terms.get(p + q - first_pos) == term
                    for q, term in phrase.items()
                )
                for p in field_terms
            )
            if count:
                expected.append((request["search_id"], document["id"], field, count))
    assert_same_rows(search.phrase_search(spark, source_dir), expected)


def test_search_by_name(spark, source_dir):
    get_terms = cache(ReferenceAnalyzer(source_dir).terms)
    expected = []
    for request, document in get_request_document_pairs(source_dir, "name"):
        query_terms = set(get_terms(request["query_text"]))
        names = document.get(NAME_LIST_COLUMNS.get(request["role"]))
        if query_terms and query_terms <= set(get_terms(*names or [])):
            expected.append((request["search_id"], document["id"]))
    assert_same_rows(search.search_by_name(spark, source_dir), expected)


def test_nested_person_filter(spark, source_dir):
    get_terms = cache(ReferenceAnalyzer(source_dir).terms)
    expected = []

    def matches_person(request, person):
        conditions = []
        if request["person_id"] is not None:
            conditions.append(request["person_id"] == person["id"])
        if request["query_text"] is not None:
            conditions.append(
                set()
                < set(get_terms(request["query_text"]))
                <= set(get_terms(person["name"]))
            )
        return bool(conditions) and all(conditions)

    for request, document in get_request_document_pairs(source_dir, "name"):
        people = document.get(PEOPLE_LIST_COLUMNS.get(request["role"])) or []
        if count := sum(matches_person(request, person) for person in people if person):
            expected.append((request["search_id"], document["id"], count))
    assert_same_rows(search.nested_person_filter(spark, source_dir), expected)


def test_intersects_long_position_lists_without_truncation(spark, tmp_path):
    actors = [
        {"id": "p", "name": name} for name in ["Ann Lee", "Ann Ray", "Bo Lee"] * 40
    ]
    source = write_tables(
        tmp_path,
        movie_index=[{"id": "f", "description": "la la di " * 5000, "actors": actors}],
        search_requests=[(1, "phrase", "la di la la"), (2, "name", "lee ann", "actor")],
    )
    assert_same_rows(
        search.phrase_search(spark, source), [(1, "f", "description", 4999)]
    )
    assert_same_rows(search.nested_person_filter(spark, source), [(2, "f", 40)])


def test_title_suggest(spark, source_dir):
    documents_by_title = defaultdict(list)
    expected = []
    for document in load(source_dir, "movie_index"):
        documents_by_title[document["title"]].append(document)
    for request in load_search_requests(source_dir, "prefix"):
        prefix = request["query_text"]
        suggestions = [
            (title, len(documents), max(get_finite_ratings(documents), default=None))
            for title, documents in documents_by_title.items()
            if prefix and title and title.lower().startswith(prefix.lower())
        ]
        suggestions.sort(
            key=lambda row: (math.inf if row[2] is None else -row[2], row[0])
        )
        expected += [
            (request["search_id"], rank, *row)
            for rank, row in enumerate(suggestions[:10], 1)
        ]
    assert_same_rows(search.title_suggest(spark, source_dir), expected)


def test_fuzzy_title_search(spark, source_dir):
    expected = []
    for request, document in get_request_document_pairs(source_dir, "fuzzy"):
        min_edits = {
            query_token: min(
                (
                    edit_distance(query_token, word)
                    for word in tokens(document["title"])
                ),
                default=math.inf,
            )
            for query_token in tokens(request["query_text"])
        }
        if min_edits and all(
            edits <= min(len(query_token) // 3, 2)
            for query_token, edits in min_edits.items()
        ):
            expected.append(
                (request["search_id"], document["id"], sum(min_edits.values()))
            )
    assert_same_rows(search.fuzzy_title_search(spark, source_dir), expected)


@pytest.fixture
def outdated_dir(tmp_path):
    """Write searches matching "kept" and "deleted" in a stale index, and "kept" plus 11 new films in the catalogue."""
    film_ids = ["kept", *(f"new{i}" for i in range(11))]
    actors = [{"id": "p", "name": "Ann Lee"}]
    indexed_fields = {
        "title": "Red Stars",
        "imdb_rating": 7.0,
        "genres": ["Drama"],
        "actors": actors,
    }
    requests = [
        {"kind": "text", "query_text": "blue star"},
        {
            "kind": "filtered",
            "query_text": "red",
            "field_values": ["Drama"],
            "min_rating": 6.0,
        },
        {"kind": "phrase", "query_text": "red star"},
        {"kind": "fuzzy", "query_text": "stirs"},
        {"kind": "prefix", "query_text": "red s"},
        {"kind": "name", "query_text": "lee", "role": "actor"},
        {"kind": "keyword", "field_name": "genres", "field_values": ["Drama"]},
        {"kind": "range", "min_rating": 6.5},
        {"kind": "Text", "query_text": "red"},
        {"kind": None, "query_text": "red"},
    ]
    return write_tables(
        tmp_path / "source",
        movie_index=[
            {"id": "kept", **indexed_fields},
            {"id": "deleted", **indexed_fields},
            {"id": "other", "title": "Red"},
        ],
        film_work=[
            ("other", "Red"),
            *((film_id, "Red Stars", "red stars", 7.0) for film_id in film_ids),
        ],
        person=[("p", "Ann Lee")],
        genre=[("g", "Drama")],
        person_film_work=[(film_id, "p", "actor") for film_id in film_ids],
        genre_film_work=[(film_id, "g") for film_id in film_ids],
        search_requests=[
            {"search_id": search_id, **request}
            for search_id, request in enumerate(requests)
        ],
    )

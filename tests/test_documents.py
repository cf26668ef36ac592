"""Tests for null handling and ordering in film documents, using hand-written expected results."""

from reelindex.plans.documents import film_documents
from reelindex.schemas import DOCUMENT_COLUMNS
from tests.support.tables import assert_same_rows, write_tables


def make_document(film_id, **fields):
    return dict.fromkeys(DOCUMENT_COLUMNS) | {"id": film_id, **fields}


def test_arrays_are_deduplicated_and_sorted_with_nulls_last(spark, tmp_path):
    actors = ["p4", "p2", "p1", "p2", "p3", "p5", "deleted", None]
    other_credits = [
        ("p1", "director"),
        ("p2", "Writer"),
        ("p3", "producer"),
        ("p4", None),
    ]
    source = write_tables(
        tmp_path,
        film_work=[("full", "Title", "Text", 8.6), ("bare",), ("dangling", "", "")],
        person=[
            ("p1", "Zoe"),
            ("p2", "ann"),
            ("p3", "Zoe"),
            ("p4", None),
            ("p5", "Ёж"),
        ],
        genre=[("g1", "drama"), ("g2", "Western"), ("g3", "Western"), ("g4", None)],
        person_film_work=[
            *[("full", person, "actor") for person in actors],
            *[("full", *credit) for credit in other_credits],
            ("dangling", "deleted", "writer"),
            ("deleted", "p1", "actor"),
        ],
        genre_film_work=[
            ("full", "g4"),
            ("full", "g1"),
            ("full", "g2"),
            ("full", "g3"),
            ("dangling", "deleted"),
        ],
    )
    full_doc = make_document(
        "full",
        imdb_rating=8.6,
        genres=["Western", "drama", None],
        title="Title",
        description="Text",
        directors_names=["Zoe"],
        actors_names=["Zoe", "ann", "Ёж", None],
        directors=[("p1", "Zoe")],
        actors=[
            ("p1", "Zoe"),
            ("p2", "ann"),
            ("p3", "Zoe"),
            ("p4", None),
            ("p5", "Ёж"),
            (None, None),
        ],
    )
    null_writer_fields = {"writers_names": [None], "writers": [(None, None)]}
    dangling_doc = make_document(
        "dangling", genres=[None], title="", description="", **null_writer_fields
    )
    assert_same_rows(
        film_documents(spark, source),
        [full_doc, dangling_doc, make_document("bare", genres=[None])],
    )

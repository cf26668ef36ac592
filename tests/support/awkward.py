"""A small synthetic catalogue of edge cases: nulls, ties, duplicates, dangling foreign keys and hot keys."""

import json
import random

from reelindex.schemas import NAME_LIST_COLUMNS, PEOPLE_LIST_COLUMNS
from tests.support.tables import timestamp_at

NAN, INFINITY = float("nan"), float("inf")
SECONDS_PER_DAY = 86_400
WORDS = (
    "the The of it it's pilot pilot's PILOT’S pilots running runs star stars ponies sky harbour harbours "
    "harbor 2.75 r2_d2 o'se книги Книга и она ёлка войны онаs éte ΟΔΟΣ İz 𝒜𝒷𝒸 extraordinarily"
).split()
SEPARATORS = [
    " ",
    " ",
    " ",
    ", ",
    ". ",
    "-",
    "\n",
    "\r\n",
    ' "',
    "\\",
    " 🎬 ",
    "''",
    " ",
    '\n{"index":',
]
NAMES = [
    "Ann Lee",
    "Ann Lee",
    "ann lee",
    "Bo Ray",
    " Bo  Ray",
    "Ann Ray",
    "Will The",
    "Ёж Войнов",
    "",
    None,
]
GENRES = ["Drama", "Drama", "drama", "Drama ", "Сказка", "Ａ", "🎬", "", None]
RATINGS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    -3.0,
    0.0,
    6.1,
    6.1,
    6.2,
    7.25,
    8.6,
    10.0,
    11.5,
    1 / 3,
]
ROLES = ["actor"] * 4 + ["director", "writer", "producer", "Actor", "", None]

# Synthetic test payloads: deliberately malformed JSON and valid edge cases.
RAW_BODIES = [
    None,
    "",
    "null",
    "7",
    '"{}"',
    "[{}]",
    "{}",
    " \n{ } \t",
    "{} x",
    "{}]",
    "{},{}",
    "{}{}",
    '{"id":',
    "{'id':'a'}",
    "{1:2}",
    '{"title":"a",}',
    '{"title":"a\tb"}',
    '{"title":"a","title":"a"}',
    '{"actors":[{"id":"a","\\u0069d":"b"}]}',
    '{"extra":{"a":1,"a":2}}',
    '{"imdb_rating":NaN}',
    '{"imdb_rating":01}',
    '{"imdb_rating":1.}',
    '{"imdb_rating":-}',
    '{"imdb_rating":+1}',
    '{"title":1 2}',
    '{"Title":null}',
    '{"":1,"year":1999,"actors":{"age":3}}',
    '{"\\u0074itle":"escaped \\"7\\" \\\\ \\u043a \\ud83c\\udfac","description":12}',
    '{"actors":[{"id":"p","age":3},null,{"age":4,"Name":null}],"title":{}}',
    '{"writers":{"id":"p","born":{"deep":1}}}',
    '{"actors":[[{"age":3}]]}',
    '{"actors":["{\\"age\\":3}"]}',
    '{"actors":"Ann"}',
    '{"actors":[{"name":{"age":3}}]}',
    '{"actors":[{"id":[]}]}',
    '{"genres":[["a"]]}',
    '{"genres":{}}',
    '{"title":["a"]}',
    '{"id":{}}',
    '{"imdb_rating":true}',
    '{"imdb_rating":[7]}',
    '{"imdb_rating":""}',
    '{"imdb_rating":" 7"}',
    '{"imdb_rating":"7\\n"}',
    '{"imdb_rating":"7d"}',
    '{"imdb_rating":"NaN"}',
    '{"imdb_rating":3.5e38}',
    '{"imdb_rating":"1e999"}',
    '{"imdb_rating":3.4e38}',
    '{"imdb_rating":"-7.50E-1"}',
    '{"imdb_rating":8.123456789012345}',
    '{"imdb_rating":0}',
    '{"imdb_rating":-0.0}',
    '{"title":1.50,"description":1E3,"id":true}',
    '{"title":false,"genres":[-0,123456789012345678901234567890123456789012,null,true,"a","a"]}',
    '{"title":"{\\"a\\":1}","genres":"[1]","actors_names":7,"writers_names":[]}',
    '{"directors":{"id":7},"actors":[null,{},{"name":"Ann","id":null}],"writers":null}',
]
RESPONSE_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>down</html>",
    '{"items":[{"index":',
    '{"items":[]} x',
    '{"items":{"index":{"error":{}}}}',
    '{"items":[null,7,{},{"index":3},{"index":{"error":"text"}},{"index":{"error":{}}}]}',
    '{"items":[{"index":{"_id":7,"status":"429","error":{"type":[],"reason":1}}}]}',
    '{"items":[{"index":{"status":4.5,"error":{"type":"a\\n\\u043a","caused_by":{"reason":"b"}}}}]}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    film_ids = [f"f{i}" for i in range(260)] + ["", "Ф", "🎬"]
    person_ids = [f"p{i}" for i in range(40)] + ["", "f1"]
    genre_ids = [f"g{i}" for i in range(len(GENRES))]

    def make_text(word_limit: int) -> str | None:
        text = "".join(
            choice(WORDS) + choice(SEPARATORS) for _ in range(rng.randrange(word_limit))
        )
        return choice([text, text, text.strip(), None])

    def sample_modified_at():
        return choice(
            [
                None,
                timestamp_at(-30 * SECONDS_PER_DAY),
                timestamp_at(0),
                timestamp_at(1e-6),
                timestamp_at(60),
                timestamp_at(60),
                timestamp_at(3 * SECONDS_PER_DAY),
                timestamp_at(4 * SECONDS_PER_DAY),
            ]
        )

    def sample_id(ids: list[str]) -> str | None:
        return choice([ids[0], choice(ids), choice([*ids, "gone", "gone", None, None])])

    def make_nullable_list(make_element) -> list | None:
        return choice(
            [None, [make_element() for _ in range(rng.randrange(5))], [make_element()]]
        )

    def make_person_entry() -> dict | None:
        return choice(
            [{"id": sample_id(person_ids), "name": choice(NAMES)}] * 9 + [None]
        )

    def make_document(film_id: str) -> dict:
        people_fields = {
            name: make_nullable_list(make_person_entry)
            for name in PEOPLE_LIST_COLUMNS.values()
        }
        name_fields = {
            name: make_nullable_list(lambda: choice(NAMES))
            for name in NAME_LIST_COLUMNS.values()
        }
        scalar_fields = {
            "id": film_id,
            "imdb_rating": choice(RATINGS),
            "title": make_text(4),
            "description": make_text(25),
        }
        return (
            scalar_fields
            | {"genres": make_nullable_list(lambda: choice([*GENRES, "Gone"]))}
            | name_fields
            | people_fields
        )

    def make_change_event(change_id: int) -> tuple:
        entity, ids = choice(
            [("film_work", film_ids[:9])] * 3
            + [("person", person_ids), ("genre", genre_ids)]
        )
        event_seconds = 15 * rng.randrange(300) + choice(
            [0, 0, 1e-6, 3 * SECONDS_PER_DAY]
        )
        arrived_at = timestamp_at(
            event_seconds + choice([-2, 0, 1, 30, 30.000001, 400, 5 * SECONDS_PER_DAY])
        )
        return (
            change_id,
            choice([entity] * 8 + ["PERSON", None]),
            sample_id(ids),
            choice([timestamp_at(event_seconds)] * 9 + [None]),
            arrived_at,
        )

    def make_bulk_response(response_id: int) -> tuple:
        outcomes = [{"status": 200}, {"status": 201}, {}] + [
            {"status": status, "error": {"type": "busy", "reason": None}}
            for status in (400, 429, 503)
        ]
        items = [
            {"index": {"_id": sample_id(film_ids[:30]), **choice(outcomes)}}
            for _ in range(rng.randrange(6))
        ]
        body = choice(
            [
                json.dumps({"items": items}),
                RESPONSE_BODIES[response_id % len(RESPONSE_BODIES)],
            ]
        )
        status = choice([200] * 6 + [None, 302, 413, 429, 503])
        return (
            response_id,
            rng.randrange(150),
            1,
            timestamp_at(300 * rng.randrange(40)),
            status,
            body,
        )

    def make_search_request(search_id: int) -> tuple:
        kind = choice(
            [
                "text",
                "phrase",
                "fuzzy",
                "prefix",
                "name",
                "name",
                "keyword",
                "range",
                "filtered",
                None,
            ]
        )
        queries_by_kind = {
            "name": [*NAMES, None, None, "ray ann", "LEE", "ежи"],
            "prefix": [
                "",
                None,
                "p",
                "PIL",
                "pilot'",
                "the ",
                "к",
                "%",
                "İ",
                "harbour",
                "𝒜𝒷𝒸",
            ],
            "fuzzy": [
                None,
                "pilto",
                "pliots",
                "of",
                "ot",
                "str sky",
                "harbr",
                "xtraordinarly",
                "𝒜𝒷𝒹",
                "книгу",
            ],
        }
        query = (
            choice(queries_by_kind[kind]) if kind in queries_by_kind else make_text(4)
        )
        field, values = choice(
            [
                ("id", film_ids),
                ("genres", GENRES),
                ("title", ["", "star"]),
                ("description", [""]),
            ]
        )
        values = make_nullable_list(
            lambda: choice(GENRES if kind == "filtered" else values)
        )
        low, high = (choice([None, choice([*RATINGS, 6.1000001])]) for _ in range(2))
        return (
            search_id,
            kind,
            query,
            choice(ROLES),
            choice([None, sample_id(person_ids)]),
            field,
            values,
            low,
            high,
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 5)

    actor_groups = [rng.sample(person_ids[1:], 6) for _ in range(6)]
    credits = [
        (
            choice([choice(film_ids), sample_id(film_ids)]),
            sample_id(person_ids),
            choice(ROLES),
        )
        for _ in range(450)
    ]
    credits += [
        (film_id, person_id, "actor")
        for film_id in film_ids[200:240]
        for person_id in rng.sample(choice(actor_groups), 5)
    ]
    update_bodies = [
        json.dumps({"title": make_text(4), "description": make_text(25)})
        for _ in range(40)
    ]
    return {
        "film_work": [
            (
                i,
                make_text(4),
                make_text(25),
                choice(RATINGS),
                choice(["movie", "tv_show", None]),
                timestamp_at(0),
                sample_modified_at(),
            )
            for i in film_ids
        ],
        "person": [(i, choice(NAMES), sample_modified_at()) for i in person_ids],
        "genre": [
            (i, name, sample_modified_at())
            for i, name in zip(genre_ids, GENRES, strict=True)
        ],
        "person_film_work": add_duplicates(credits),
        "genre_film_work": add_duplicates(
            [(sample_id(film_ids), sample_id(genre_ids[:-1])) for _ in range(400)]
        ),
        "sync_marks": [
            ("films_last_update", "2021-07-10 03:00:00.000 +0300"),
            ("persons_last_update", "2021-07-09 19:01:00-05:00"),
            ("genres_last_update", "last week"),
            ("other", "2030-01-01 00:00:00+00:00"),
        ],
        "movie_index": [make_document(i) for i in [*film_ids[::2], "gone"]],
        "change_feed": add_duplicates([make_change_event(i) for i in range(600)]),
        "raw_documents": [
            (i, sample_id(film_ids[:8]) or "new", timestamp_at(rng.randrange(12)), raw)
            for i, raw in enumerate(add_duplicates(RAW_BODIES * 2 + update_bodies))
        ],
        "bulk_responses": add_duplicates([make_bulk_response(i) for i in range(300)]),
        "search_requests": [make_search_request(i) for i in range(240)],
        "stop_words": [(word, "en") for word in ("the", "of", "it", "will")]
        + [("и", "ru"), ("она", "ru"), ("it", "ru"), ("run", "ru"), ("star", "de")],
    }

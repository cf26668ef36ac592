import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelindex.operators import similarity
from reelindex.operators.graph import compute_credit_page_rank
from reelindex.operators.similarity import find_films_sharing_people
from reelindex.schemas import ROLES
from reelindex.sources.catalogue import Catalogue
from tests.support.tables import assert_same_rows, timestamp_at, load, write_tables


def network(source_dir, roles=None):
    nodes = {
        (entity, row["id"])
        for entity in ("film_work", "person")
        for row in load(source_dir, entity)
    }
    neighbours = defaultdict(set)
    for credit in load(source_dir, "person_film_work"):
        film = ("film_work", credit["film_work_id"])
        person = ("person", credit["person_id"])
        if (
            film in nodes
            and person in nodes
            and (roles is None or credit["role"] in roles)
        ):
            neighbours[film].add(person)
            neighbours[person].add(film)
    return neighbours


def components(source_dir):
    neighbours, rows = network(source_dir), {}
    for film in load(source_dir, "film_work"):
        component, frontier = set(), (
            set() if film["id"] in rows else {("film_work", film["id"])}
        )
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        film_ids = sorted(
            node_id for entity, node_id in component if entity == "film_work"
        )
        rows |= {
            film_id: (
                film_id,
                film_ids[0],
                len(film_ids),
                len(component) - len(film_ids),
            )
            for film_id in film_ids
        }
    return list(rows.values())


def compute_page_rank(source_dir, iterations):
    neighbours = network(source_dir, ROLES)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 + 0.85 * sum(map(contributions.get, adjacent))
            for node, adjacent in neighbours.items()
        }
    return [(*node, score) for node, score in scores.items()]


def test_page_rank_with_sharded_high_degree_nodes(spark, awkward_dir):
    scores_df = compute_credit_page_rank(
        Catalogue.from_parquet(spark, awkward_dir), iterations=3, edges_per_shard=4
    )
    assert_same_rows(scores_df, compute_page_rank(awkward_dir, 3))


@pytest.mark.parametrize(
    ("min_shared", "min_similarity", "rare_films"),
    [(3, 0.5, 0), (3, 0.5, 45), (2, 0.3, 45)],
)
def test_crew_similarity_matches_brute_force(
    spark, tmp_path, monkeypatch, min_shared, min_similarity, rare_films
):
    monkeypatch.setattr(similarity, "LARGE_CREW", 5)
    monkeypatch.setattr(similarity, "TILE_ROWS", 8)
    rng = random.Random(3)
    people = [f"p{i}" for i in range(25)]
    crews = {
        f"f{i:03}": set(rng.choices(people, range(1, 26), k=rng.randint(1, 16)))
        for i in range(200)
    }
    source = write_tables(
        tmp_path,
        film_work=[(film,) for film in crews],
        person=[(person,) for person in people],
        person_film_work=[
            (film, person, "actor") for film, crew in crews.items() for person in crew
        ],
    )
    overlaps = [
        (a, b, len(crews[a] & crews[b]), len(crews[a] | crews[b]))
        for a, b in combinations(crews, 2)
    ]
    expected = [
        (a, b, n, n / union)
        for a, b, n, union in overlaps
        if n >= min_shared and n / union >= min_similarity
    ]
    assert expected
    actual_df = find_films_sharing_people(
        Catalogue.from_parquet(spark, source), min_shared, min_similarity, rare_films
    )
    assert_same_rows(actual_df, expected)

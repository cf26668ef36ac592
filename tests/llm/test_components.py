import random
from itertools import pairwise

import pytest

from reelindex.llm.components import connected_components
from reelindex.runtime import create_local_df
from reelindex.schemas import LONG, build_schema
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_finds_chain_and_star_components_across_tasks(spark, links_per_task):
    nodes = random.Random(0).sample(range(-(10**15), 10**15), 600)
    chain = nodes[:400]
    star = nodes[400:598]
    pair = nodes[598:]
    edges = [*pairwise(chain), *((max(star), leaf) for leaf in star), pair, pair[::-1]]
    components_df = connected_components(
        create_local_df(spark, edges, build_schema(a=LONG, b=LONG)), links_per_task
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for component in (chain, star, pair)
            for node in component
        ],
    )

from collections import Counter, defaultdict
from itertools import product

import pytest

from bagwarden.llm import linking
from bagwarden.session import write_work_table

_CLIQUE = [(node, 0, True, True) for node in range(100)]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(linking, "MAX_BLOCK_ROWS", 10)


def collect_tiles(spark, members: list[tuple]) -> list:
    members_df = spark.createDataFrame(
        members, "node long, clique long, left boolean, right boolean"
    )
    return linking.assign_tiles(
        members_df.selectExpr("*", "1L AS group", "5L AS size"), write_work_table
    ).collect()


@pytest.mark.parametrize("sides", [(True, True), (True, False), (False, True)])
def test_tiles_cover_each_non_clique_pair_exactly_once(spark, sides):
    members = _CLIQUE + [(node, None, *sides) for node in range(100, 125)]
    tiles = defaultdict(list)
    for row in collect_tiles(spark, members):
        tiles[row.left_block, row.right_block].append(row)
    actual_pairs = [
        (a.node, b.node)
        for rows in tiles.values()
        for a, b in product(rows, rows)
        if a.left and b.right
    ]
    expected_pairs = [
        (left_node, right_node)
        for (left_node, left_clique, is_left, _), (
            right_node,
            right_clique,
            _,
            is_right,
        ) in product(members, members)
        if is_left and is_right and None in (left_clique, right_clique)
    ]
    assert Counter(actual_pairs) == Counter(expected_pairs)

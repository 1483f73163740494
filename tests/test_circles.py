import random

import pytest
from linetally.operators.components import connected_components


@pytest.fixture(scope="module")
def graph():
    """Three dense groups, a hub that knows everybody, and a few loners."""
    draw = random.Random(4)
    friends = {str(i): set() for i in range(75)}
    for i in range(70):
        for j in range(i):
            if i // 23 == j // 23 and draw.random() < 0.3 or j == 0 or draw.random() < 0.01:
                friends[str(i)].add(str(j))
                friends[str(j)].add(str(i))
    return friends


def test_components_of_long_paths_and_strings(spark):
    path = [(str(i), str(i + 1)) for i in range(100, 140)] + [("a", "b"), ("b", "a"), ("c", "c")]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(path, "a string, b string")).collect()}
    found = {i: c for i, c in found.items() if i != c}
    assert found == {**{str(i): "100" for i in range(101, 141)}, "b": "a"}

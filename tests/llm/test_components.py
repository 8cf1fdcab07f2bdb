import random

from tests.llm.corpus import reference_connected_components
from viewcast.llm import components


def test_chain_star_and_random_graphs_converge_in_few_passes(spark, monkeypatch):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(2500, leaf) for leaf in range(2000, 3000) if leaf != 2500]
    edges += [tuple(rng.sample(range(5000, 5400), 2)) for _ in range(250)]
    passes = []
    first_neighbours = components._first_neighbours
    monkeypatch.setattr(
        components,
        "_first_neighbours",
        lambda *args: passes.append(1) or first_neighbours(*args),
    )
    ignored_edges = [(9000, 9000), (9001, None), *edges[:5]]
    actual = components.connected_components(
        spark.createDataFrame(edges + ignored_edges, "x long, y long")
    ).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
    assert len(passes) < 18


def test_no_edges(spark):
    result = components.connected_components(
        spark.createDataFrame([], "x string, y string")
    )
    assert result.columns == ["node", "component"] and result.isEmpty()

"""Connected components by iterative graph contraction, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.sources.workspace import materialize

VALUE_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for every node connected to another node.

    ``edges`` must have two columns of the same orderable type. Edge direction, duplicate edges, self-loops and edges
    with a null endpoint are ignored.

    Each pass relabels every node with the lowest-ranked node in its neighbourhood and drops the resulting self-loops.
    The first passes rank nodes by value, which resolves the stars and cliques formed by duplicates. Later passes rank
    by a reseeded hash, which shrinks any graph, including long chains, by a constant fraction per pass (Bögeholz,
    Brand and Todor, 2020). High-degree nodes are aggregated map-side, and joins run against materialised tables so
    that Spark can split skewed partitions.
    """
    edges, label_maps = _deduplicate_edges(edges), []
    while not edges.isEmpty():
        labels = materialize(
            _first_neighbours(edges, len(label_maps)), "component-names"
        )
        label_maps.append(labels)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(labels.toDF(endpoint, "name"), endpoint)
                .withColumn(endpoint, F.col("name"))
                .select("a", "b")
            )
        edges = _deduplicate_edges(edges)
    if not label_maps:
        return edges.toDF("node", "component")

    components = label_maps[-1]
    for previous_labels in reversed(label_maps[:-1]):
        components = with_component(
            previous_labels.toDF("node", "name"), components, "name"
        ).drop("name")
    if len(label_maps) > 1:
        components = materialize(components, "components")
    return (
        components
        if len(label_maps) <= VALUE_ORDERED_PASSES
        else _relabel_by_min_node(components)
    )


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add a ``component`` column. Isolated nodes use their own id as the component."""
    joined = df.join(
        components.select(F.col("node").alias(node_col), "component"), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter("a != b")
    return materialize(
        valid_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
        "component-edges",
    )


def _first_neighbours(edges: DataFrame, done: int) -> DataFrame:
    def rank(node: str) -> Column:
        return (
            F.col(node)
            if done < VALUE_ORDERED_PASSES
            else F.xxhash64(node, F.lit(done // VALUE_ORDERED_PASSES))
        )

    min_endpoint = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("least")),
        "component-least",
    )
    return materialize(
        components.join(min_nodes, "component").selectExpr(
            "node", "least AS component"
        ),
        "components",
    )

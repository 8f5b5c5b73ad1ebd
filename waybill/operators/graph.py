"""Graph algorithms as iterative joins. Each pass is staged to Parquet to truncate query plans and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.ordered import compute_median_bounds
from waybill.session import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to the representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is contracted into the
    node with the lowest hash among itself and its neighbours, and the remaining edges feed the
    next pass. The graph never grows, and the number of passes is logarithmic in component size,
    regardless of diameter.
    """
    contractions = []
    edges = stage_as_parquet(edges.select("a", "b").filter("a != b"))
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, b, b, a) AS (node, other)"
        )
        representative = F.expr(
            f"min_by(other, struct(xxhash64({len(contractions)}, other), other)) AS component"
        )
        contraction = stage_as_parquet(neighbours.groupBy("node").agg(representative))
        contractions.append(contraction)
        edges = stage_as_parquet(
            edges.join(contraction.toDF("a", "new_a"), "a")
            .join(contraction.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
    components = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        components = contraction.join(
            components.toDF("component", "later"), "component", "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return components


def shortest_paths(edges: DataFrame, hops_per_pass: int = 4) -> DataFrame:
    """Compute all-pairs shortest paths in a directed graph by ``cost``, breaking ties by fewest ``legs``.

    Edges have an ``origin``, a ``destination`` and a positive ``cost``. Each step carries every path
    forward via a zero-leg self-loop, and extends those improved in the previous step along each
    outgoing edge. The search stops when no path improves.
    """
    transitions_sql = "stack(2, origin, bigint(cost), 1, destination, 0L, 0) AS (via, extra_cost, extra_legs)"
    transitions = stage_as_parquet(
        edges.selectExpr(transitions_sql, "destination AS beyond").distinct()
    )
    join_condition = F.expr(
        "destination = via AND (extra_legs = 0 OR (improved AND beyond != origin))"
    )
    best_path = F.expr(
        "min(struct(cost + extra_cost AS cost, legs + extra_legs AS legs, extra_legs > 0 AS improved))"
    )
    paths = edges.selectExpr(
        "origin", "destination", "cost", "1 AS legs", "true AS improved"
    )
    while not paths.filter("improved").isEmpty():
        for _ in range(hops_per_pass):
            relaxed = (
                paths.join(transitions, join_condition)
                .groupBy("origin", "beyond")
                .agg(best_path.alias("best"))
            )
            paths = relaxed.selectExpr("origin", "beyond AS destination", "best.*")
        paths = stage_as_parquet(paths)
    return paths.drop("improved")


def find_city_fastest_paths(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Find the fastest path between all connected cities, weighting each edge by its median trip duration."""
    edge_cols = ["origin", "destination"]
    durations = (
        trips.join(routes.filter("origin_city != destination_city"), "route_id")
        .selectExpr(
            "origin_city AS origin",
            "destination_city AS destination",
            "bigint(arrival_datetime - departure_datetime) AS seconds",
        )
        .filter("seconds >= 1")
    )
    edges = stage_as_parquet(
        compute_median_bounds(durations, edge_cols, "seconds").selectExpr(
            *edge_cols, "lower_middle AS cost"
        )
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct_seconds"), edge_cols, "left")
        .toDF(
            "origin_city",
            "destination_city",
            "travel_seconds",
            "legs",
            "direct_seconds",
        )
    )

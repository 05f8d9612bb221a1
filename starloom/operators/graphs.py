"""Graph algorithms as joins and aggregations over an edge table with `source` and `target`.

Each loop checkpoints its state to truncate lineage and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.operators.joins import LookupTable, lookup, lookup_metrics
from starloom.workspace import IterationState, checkpoint_with_metrics, materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected, non-root `node` to its `root`, the minimum node in its component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never grows, and long chains take logarithmically many steps.
    """
    links = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    links, counts = checkpoint_with_metrics(
        links.filter("high <> low").distinct(), links="count(*)"
    )
    state = IterationState(edges.sparkSession)
    while counts["links"]:
        min_neighbors = links.groupBy(expr("high AS low")).agg(
            expr("min(low) AS lowest")
        )
        large_star = lookup(links, min_neighbors, ["low"]).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        min_neighbors, metrics = checkpoint_with_metrics(
            large_star.groupBy("high").agg(
                expr("min(low) AS lowest"),
                expr("max(moved) OR min(low) < max(low) AS moved"),
            ),
            moved="count_if(moved)",
            **lookup_metrics(["high", "lowest"]),
        )
        if not metrics["moved"]:
            break
        small_star = LookupTable(min_neighbors.drop("moved"), ["high"], metrics).join(
            large_star
        )
        small_star = small_star.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
        links, counts = state.save(small_star.distinct(), links="count(*)")
    return links.selectExpr("high AS node", "low AS root")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost` for each connected node pair, and the fewest `hops` at that cost.

    Edges must be unique and have a positive double `cost`. Each iteration uses a join to extend
    paths by one edge, considering only those that improved in the previous iteration.
    """
    steps = edges.filter("source <> target").selectExpr(
        "source AS via", "target", "cost AS step"
    )
    edge_lookup = LookupTable(steps, ["via"])
    best_paths = edge_lookup.table.selectExpr(
        "via AS source", "target", "step AS cost", "1 AS hops"
    )
    state = IterationState(edges.sparkSession)
    hops = 1
    while True:
        frontier = best_paths.filter(f"hops = {hops}").selectExpr(
            "source", "target AS via", "cost"
        )
        hops += 1
        extended = edge_lookup.join(frontier, "inner").filter("source <> target")
        extended = extended.selectExpr(
            "source", "target", "cost + step AS cost", f"{hops} AS hops"
        )
        unchanged = f"min(if(hops < {hops}, cost, NULL)) = min(cost)"
        best_paths, metrics = state.save(
            best_paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(
                expr("min(cost) AS cost"),
                expr(f"if({unchanged}, min(hops), {hops}) AS hops"),
            ),
            improved=f"count_if(hops = {hops})",
        )
        if not metrics["improved"]:
            return best_paths


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return `weight_out`, `weight_in` and the weighted PageRank `score` for each `node`.

    With probability `damping`, the random walk follows an edge chosen in proportion to its
    `weight`. Otherwise, and always from a dangling node, it teleports to a random node. Before
    normalization, a node's score is therefore 1 plus the contributions of its incoming edges.

    Each iteration is a join and a sum. Iteration stops once the total change over a checkpoint
    interval is within `tolerance`, relative to the sum of all scores.
    """
    # At convergence, teleport mass is one per node. Rescaling to match saves most iterations.
    metric_exprs = {
        "total": "sum(score)",
        "moved": "sum(abs(score - earlier))",
        "rescale": f"count(*) / sum(score * if(weight_out > 0, 1 - {damping}D, 1))",
    }
    edges, _ = materialize(edges)
    state = IterationState(edges.sparkSession)
    nodes, metrics = state.save(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
        )
        .groupBy("node")
        .agg(expr("sum(sent) AS weight_out"), expr("sum(got) AS weight_in"))
        .selectExpr("*", "0D AS earlier", "1D AS score"),
        **metric_exprs,
    )
    transitions = lookup(
        edges, nodes.selectExpr("node AS source", "weight_out"), ["source"]
    )
    transitions, _ = materialize(
        transitions.selectExpr(
            "source AS node", "target", f"{damping}D * weight / weight_out AS share"
        )
    )
    while metrics["total"] and metrics["moved"] > tolerance * metrics["total"]:
        nodes = nodes.withColumn("earlier", col("score") * metrics["rescale"]).drop(
            "score"
        )
        scores = nodes.selectExpr("node", "earlier AS score")
        teleports = nodes.selectExpr("node", "1D")
        for _ in range(_CHECKPOINT_INTERVAL):
            contribs = transitions.join(scores, "node").selectExpr(
                "target AS node", "score * share AS flow"
            )
            scores = (
                contribs.union(teleports)
                .groupBy("node")
                .agg(expr("sum(flow) AS score"))
            )
        nodes, metrics = state.save(nodes.join(scores, "node"), **metric_exprs)
    normalized_score = (col("score") / metrics["total"]).alias("score")
    return nodes.select("node", "weight_out", "weight_in", normalized_score)

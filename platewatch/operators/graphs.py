"""Algorithms on the vehicle mention graph and the bipartite author-plate graph.

The algorithms iterate joins and aggregations until convergence. Each iteration is materialized to
shared storage, which truncates lineage and limits recomputation after an executor loss to one
iteration. Intermediate data is deleted once the result is written.
"""

from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.authors import is_named
from platewatch.functions.measures import grand_total
from platewatch.operators.skew import find_skewed_keys, rows_per_key, salted_join
from platewatch.operators.vehicles import build_mention_edges
from platewatch.scratch import drops_intermediates, materialize, materialize_narrow

# Maximum number of steps chained into one plan between materializations. Early iterations use
# fewer steps, because they shrink the tables that all later steps read.
_MAX_STEPS = 8

_SIDES = ("plate", "author")


def mention_groups(reports: DataFrame) -> DataFrame:
    """Return each linked vehicle with the smallest vehicle and size of its connected component."""
    members = connected_components(_mention_edges(reports)).toDF(
        "vehicle", "group_vehicle"
    )
    group_sizes = members.groupBy("group_vehicle").agg(F.count("*").alias("group_size"))
    skewed_keys = find_skewed_keys(members, "group_vehicle")
    members_with_size = salted_join(members, group_sizes, "group_vehicle", skewed_keys)
    return members_with_size.select("vehicle", "group_vehicle", "group_size")


def mention_rank(reports: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the in-degree and PageRank of each vehicle in the mention graph."""
    return page_rank(_mention_edges(reports), damping).toDF(
        "vehicle", "mentioned_by", "score"
    )


@drops_intermediates
def reporting_rings(reports: DataFrame, min_links: int = 3) -> DataFrame:
    """Return the k-core of the bipartite graph of named authors and plates, for k = `min_links`.

    Removing a plate lowers its authors' degrees and vice versa, so pruning alternates sides.
    """
    named_reports = reports.where(is_named(F.col("author_name")))
    edges = materialize(
        named_reports.select("license_plate", "author_name").toDF(*_SIDES).distinct()
    )
    skewed_keys = {side: find_skewed_keys(edges, side) for side in _SIDES}

    def compute_degrees(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(side).agg(F.count("*").alias("links"))

    def filter_by_degree(
        df: DataFrame, side: str, degree_source: DataFrame
    ) -> DataFrame:
        eligible_vertices = (
            compute_degrees(degree_source, side)
            .where(F.col("links") >= min_links)
            .select(side)
        )
        return salted_join(df, eligible_vertices, side, skewed_keys[side], "left_semi")

    steps = 2
    while True:
        # Each step filters the materialized `edges`, so the plan gains one join and doesn't double.
        pruned_edges = edges
        for side in islice(cycle(_SIDES), steps - 1):
            pruned_edges = filter_by_degree(edges, side, degree_source=pruned_edges)
        edges = materialize(
            filter_by_degree(pruned_edges, "author", degree_source=pruned_edges)
        )
        # Each iteration prunes authors last, so only plates can still be below `min_links`.
        if compute_degrees(edges, "plate").where(F.col("links") < min_links).isEmpty():
            break
        steps = min(2 * steps, _MAX_STEPS)

    plates, authors = (
        compute_degrees(edges, side).select(F.lit(side), "*") for side in _SIDES
    )
    return authors.union(plates).toDF("member_type", "member", "links")


@drops_intermediates
def connected_components(edges: DataFrame, max_degree: int | None = None) -> DataFrame:
    """Label each `vertex` with the smallest vertex in its connected component, as `root`.

    `edges` must have `source` and `target` columns and no self-loops.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and a path
    of n vertices takes about log n iterations. Vertices with more than `max_degree` edges
    (default: `rows_per_key`) are salted across several tasks.
    """
    max_degree = max_degree or rows_per_key(edges)
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    canonical_edges = materialize_narrow(
        edges.select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        ).distinct()
    )
    while True:
        vertices = (
            canonical_edges.select(F.explode(F.array(high, low)).alias("vertex"), low)
            .groupBy("vertex")
            .agg(F.min(low).alias("least"), F.count("*").alias("degree"))
        )
        # Convergence check: in a star, any vertex with a smaller neighbour has degree 1.
        unconverged_count, highest_degree = vertices.agg(
            F.count_if((min_neighbour < F.col("vertex")) & (F.col("degree") > 1)),
            F.max("degree"),
        ).first()
        if not unconverged_count:
            return vertices.select("vertex", min_neighbour.alias("root"))
        skewed_keys = {
            endpoint: (
                find_skewed_keys(canonical_edges, endpoint, max_degree)
                if highest_degree > max_degree
                else None
            )
            for endpoint in canonical_edges.columns
        }

        # Large-star: connect each vertex's larger neighbours to its closed neighbourhood's minimum.
        min_by_low = vertices.select(F.col("vertex").alias("low"), min_neighbour)
        rewired_edges = salted_join(
            canonical_edges, min_by_low, "low", skewed_keys["low"]
        )
        rewired_edges = rewired_edges.select(
            high, min_neighbour.alias("low")
        ).distinct()
        # Small-star: connect each vertex and its smaller neighbours to the smallest of them.
        min_by_high = rewired_edges.groupBy(high).agg(F.min(low).alias("least"))
        rewired_edges = salted_join(
            rewired_edges, min_by_high, "high", skewed_keys["high"]
        )
        leaf = F.when(low == min_neighbour, high).otherwise(low)
        canonical_edges = materialize_narrow(
            rewired_edges.select(
                leaf.alias("high"), min_neighbour.alias("low")
            ).distinct()
        )


@drops_intermediates
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0008
) -> DataFrame:
    """Compute `in_degree` and PageRank `score` per `vertex` from distinct `source`-`target` edges.

    Teleportation and dangling vertices both distribute score uniformly, so they only scale the
    result. Each vertex starts with one unit of rank and repeatedly propagates `damping` times what
    it last received; its score is proportional to its accumulated rank. Vertices that stop
    receiving contributions drop out of the joins.

    Once no vertex receives more than e, every total has a relative error of at most e. So
    `tolerance` bounds the relative error of every score, including the smallest.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edges = materialize(edges.select("source", "target"))
    skewed_keys = find_skewed_keys(edges, "source")
    vertices = (
        edges.select(
            F.posexplode(F.array("source", "target")).alias("is_target", "vertex")
        )
        .groupBy("vertex")
        .agg(F.sum("is_target").alias("in_degree"))
    )
    edges_with_degree = salted_join(
        edges, edges.groupBy("source").count(), "source", skewed_keys
    )
    # A zero-weight self-loop carries each vertex's accumulated rank from one step to the next.
    transitions = materialize(
        edges_with_degree.select(
            "source", "target", (damping / F.col("count")).alias("weight")
        ).union(vertices.select("vertex", "vertex", F.lit(0.0)))
    )

    received = F.col("received")
    weight = F.col("weight")
    active_vertices = transitions.where(weight == 0).select(
        "source", F.lit(1.0).alias("received")
    )
    rank_deltas = active_vertices.toDF("source", "gained")
    steps = 2
    while True:
        state = active_vertices.withColumn("gained", F.lit(0.0))
        for _ in range(steps):
            contribution = F.when(weight == 0, F.col("gained")).otherwise(
                received * weight
            )
            state = (
                salted_join(transitions, state, "source", skewed_keys)
                .groupBy(F.col("target").alias("source"))
                .agg(
                    F.sum(received * weight).alias("received"),
                    F.sum(contribution).alias("gained"),
                )
            )
        state = materialize(state)
        rank_deltas = rank_deltas.union(state.select("source", "gained"))
        if state.where(received > tolerance).isEmpty():
            break
        active_vertices = state.where(received > 0).drop("gained")
        if steps < _MAX_STEPS:
            transitions = materialize(
                salted_join(
                    transitions, active_vertices, "source", skewed_keys, "left_semi"
                )
            )
            steps *= 2

    totals = rank_deltas.groupBy(F.col("source").alias("vertex")).agg(
        F.sum("gained").alias("total")
    )
    score = (F.col("total") / grand_total(totals, "total")).alias("score")
    return vertices.join(totals.select("vertex", score), "vertex")


def _mention_edges(reports: DataFrame) -> DataFrame:
    return (
        build_mention_edges(reports)
        .select("vehicle", "mentioned_vehicle")
        .toDF("source", "target")
    )

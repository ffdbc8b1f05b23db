"""Graph algorithms on user and product graphs built from clickstream events.

These functions are iterative: they trigger Spark jobs when called and truncate lineage by writing to shared storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type
from shoptrail.operators.skew import lookup
from shoptrail.operators.timelines import with_adjacent_events
from shoptrail.schema import PURCHASE, VIEW
from shoptrail.workspace import ScratchFolder, materialize

ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to the smallest node in its connected component.

    Input edges are ``(child, parent)`` with ``parent < child``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), "Connected Components in
    MapReduce and Beyond". Chain lengths halve on each iteration, the edge count never grows, and no step
    collects a node's adjacency list.
    """

    def with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
        return lookup(
            edges,
            edges.groupBy(F.col("child").alias(join_key)).agg(
                F.min("parent").alias("lowest")
            ),
            [join_key],
        )

    with ScratchFolder(edges.sparkSession, "components") as scratch:
        edges = scratch.keep(edges.distinct())
        while not _is_star_forest(edges):
            large_star = with_min_parent(edges, "parent").select(
                "child", F.coalesce("lowest", "parent").alias("parent")
            )
            new_child = F.when(
                F.col("parent") == F.col("lowest"), F.col("child")
            ).otherwise(F.col("parent"))
            small_star = with_min_parent(large_star, "child").select(
                new_child.alias("child"), F.col("lowest").alias("parent")
            )
            edges = scratch.keep(small_star.distinct())
        return materialize(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    is_multi_edge_child = F.bool_or(F.col("role") == "child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_multi_edge_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users who share sessions, directly or transitively. The group ID is the smallest user ID."""
    session_users = (
        events.filter(F.col("session_id") != "")
        .select("session_id", F.col("user_id").alias("child"))
        .distinct()
    )
    sessions = session_users.groupBy("session_id").agg(
        F.min("child").alias("parent"), F.count("*").alias("users")
    )
    edges = lookup(
        session_users, sessions.filter(F.col("users") > 1), ["session_id"], "inner"
    )
    components = connected_components(
        edges.filter(F.col("parent") < F.col("child")).select("child", "parent")
    )

    group_sizes = components.groupBy(F.col("parent").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = components.select(F.col("child").alias("user_id"), "parent")
    users = lookup(events.select("user_id").distinct(), members, ["user_id"])
    user_groups = users.select(
        "user_id", F.coalesce("parent", "user_id").alias("group_id")
    )
    return lookup(user_groups, group_sizes, ["group_id"]).fillna({"group_size": 1})


def propagate(edges: DataFrame, steps: int) -> DataFrame:
    """Seed the null node with 1 and propagate values ``steps`` times along ``(source, target, weight)`` edges.

    Returns ``(node, value)`` for the nodes reached in the final step.
    """
    with ScratchFolder(edges.sparkSession, "propagate") as scratch:
        edges = scratch.keep(edges)
        messages = edges.filter(F.col("source").isNull()).withColumn(
            "value", F.lit(1.0)
        )
        for step in range(1, steps + 1):
            weighted_sum = F.sum(F.col("weight") * F.col("value"))
            node_values = messages.groupBy(F.col("target").alias("source")).agg(
                weighted_sum.alias("value")
            )
            if step % ITERATIONS_PER_PLAN == 0 and step < steps:
                node_values = scratch.keep(node_values)
            messages = lookup(edges, node_values, ["source"], "inner")
        return materialize(node_values.withColumnRenamed("source", "node"))


def product_navigation_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for products linked by consecutive views within a session.

    The uniform contribution from teleportation and dangling nodes is stored once, on the null node. Each
    iteration is then a single join and aggregation, with no global sum to redistribute.
    """
    views = events.filter(is_event_type(VIEW) & F.col("product_id").isNotNull())
    transitions = materialize(
        with_adjacent_events(
            views, "session_id", ties=["product_id"], carry=["product_id"]
        )
        .groupBy(
            F.col("product_id").alias("source"),
            F.nullif("next.product_id", "product_id").alias("target"),
        )
        .count()
    )
    has_target = F.col("target").isNotNull()
    products = transitions.groupBy("source").agg(
        F.sum(F.when(has_target, F.col("count"))).alias("departures")
    )
    product_count = max(products.count(), 1)

    navigation_edges = lookup(
        transitions.filter(has_target), products, ["source"]
    ).select(
        "source",
        "target",
        (damping * F.col("count") / F.col("departures")).alias("weight"),
    )
    teleport_probability = F.when(F.col("departures").isNull(), 1.0).otherwise(
        1 - damping
    )
    teleport_edges = products.select(
        "source", (teleport_probability / product_count).alias("weight")
    )
    product_edges = navigation_edges.unionByName(
        teleport_edges, allowMissingColumns=True
    )
    null_node_edges = product_edges.groupBy("target").agg(
        F.sum("weight").alias("weight")
    )

    node_values = propagate(
        product_edges.unionByName(null_node_edges, allowMissingColumns=True), iterations
    )
    base_rank = node_values.filter(F.col("node").isNull()).select("value").scalar()
    score = (F.coalesce("value", F.lit(0.0)) + base_rank) / product_count
    ranked = lookup(
        products.select(F.col("source").alias("node")), node_values, ["node"]
    )
    return ranked.select(F.col("node").alias("product_id"), score.alias("score"))


def purchase_reach_probability(events: DataFrame, steps: int = 20) -> DataFrame:
    """Compute the probability of reaching any purchase within ``steps`` transitions, per product and event type.

    Sessions are modelled as a Markov chain. All purchases map to one absorbing state, the null node, and
    probabilities propagate backwards along the transitions.
    """

    def build_state_key(event: Column) -> Column:
        return F.when(
            event["event_type"] != PURCHASE,
            F.concat(event["event_type"], F.lit(":"), event["product_id"]),
        )

    def build_transition(next_state: Column, has_next: Column, count: Column) -> Column:
        return F.struct(
            next_state.alias("source"),
            has_next.alias("continues"),
            count.alias("times"),
        )

    tiebreak_columns = ["event_id", "event_type", "product_id"]
    state_columns = ["product_id", "event_type"]
    current_state = build_state_key(F.struct(*state_columns))
    next_transition = build_transition(
        build_state_key(F.col("next")), F.col("next").isNotNull(), F.lit(1)
    )
    duplicate_transition = build_transition(
        current_state, F.lit(True), F.col("copies") - 1
    )
    transitions = materialize(
        with_adjacent_events(
            events.filter(F.col("product_id").isNotNull()),
            "session_id",
            tiebreak_columns,
            carry=state_columns,
        )
        .filter(~is_event_type(PURCHASE))
        .select(
            *state_columns, F.inline(F.array(next_transition, duplicate_transition))
        )
        .filter(F.col("times") > 0)
        .groupBy(*state_columns, "source", "continues")
        .agg(F.sum("times").alias("times"))
    )
    states = transitions.groupBy(*state_columns).agg(F.sum("times").alias("visits"))
    edges = lookup(transitions.filter("continues"), states, state_columns).select(
        "source",
        current_state.alias("target"),
        (F.col("times") / F.col("visits")).alias("weight"),
    )
    purchase_self_loop = events.sparkSession.range(1, numPartitions=1).select(
        F.lit(1.0).alias("weight")
    )

    node_values = propagate(
        edges.unionByName(purchase_self_loop, allowMissingColumns=True), steps
    )
    probability = F.least(F.coalesce("value", F.lit(0.0)), F.lit(1.0)).alias(
        "probability"
    )
    return lookup(
        states.withColumn("node", current_state), node_values, ["node"]
    ).select(*state_columns, "visits", probability)

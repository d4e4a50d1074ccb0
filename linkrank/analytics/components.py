"""Connected components over distinct edges. A component's id is its smallest node id."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.analytics.giant import contract_giant_component
from linkrank.functions.numbers import null_to_zero, seeded_hash
from linkrank.operators.edges import EDGE_COLUMNS, explode_endpoints, undirected_pairs
from linkrank.operators.graph import Graph
from linkrank.plans.adjacency import find_hubs, gather, estimate_num_partitions
from linkrank.plans.chains import resolve_chain_ends
from linkrank.plans.checkpoints import Saved, checkpoint, materialize
from linkrank.plans.skew import Hubs, salted_join

# Labels still changing after this many steps are on long paths, where pointer jumping is worth
# the extra join.
STEPS_BEFORE_SHORTCUTS = 10

# Smaller graphs skip contraction because the overhead of the extra jobs outweighs the savings.
MIN_EDGES_TO_FOLD = 200_000

_MIN_LABEL = -(1 << 63)


def assign_component_ids(members: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)``, grouping nodes by all the other columns."""
    label_columns = [name for name in members.columns if name != "node"]
    components = members.groupBy(*label_columns).agg(
        F.min("node").alias("component"), F.count("*").alias("count")
    )
    assigned = salted_join(members, components, label_columns, key_counts=components)
    return assigned.selectExpr("node", "component", "count AS component_size")


def weak_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)`` for the weakly connected components."""
    return assign_component_ids(label_weak_components(edges))


def label_weak_components(
    edges: DataFrame, rows_per_salt: int | None = None
) -> DataFrame:
    """Return ``(node, last, depth)``: each component's final label and its contraction level.

    Every node is merged into the node with the lowest random label within two hops, and the
    process repeats on the contracted graph (based on Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). The number of levels is logarithmic even for a long chain.
    Nodes with more than ``rows_per_salt`` edges are salted; the default depends on the graph size.
    """
    spark = edges.sparkSession
    levels: list[Saved] = []
    pairs = checkpoint(undirected_pairs(edges), n=F.count("*"))
    while pairs.metrics["n"] or not levels:
        total_degree = 2 * pairs.metrics["n"]
        # Hashing a single long is collision-free, so the hash serves as the node id from here on.
        min_label = F.least(
            *(seeded_hash(len(levels), endpoint) for endpoint in EDGE_COLUMNS)
        )
        one_hop = checkpoint(
            _min_neighbour_label(pairs.rows, min_label),
            estimate_num_partitions(spark, total_degree),
            n=F.count("*"),
            max_degree=null_to_zero(F.max("degree")),
        )
        num_partitions = estimate_num_partitions(
            spark, total_degree, one_hop.metrics["n"]
        )
        max_degree = one_hop.metrics["max_degree"]
        hubs = find_hubs(
            one_hop.rows, F.col("degree"), max_degree, total_degree, rows_per_salt
        )

        min_label = F.least("src_label", "dst_label")
        two_hop = _min_neighbour_label(
            _join_labels(pairs.rows, one_hop.rows, hubs), min_label
        ).drop("degree")
        levels.append(
            checkpoint(two_hop, num_partitions, n=F.count("*")).replacing(one_hop)
        )
        contracted = _join_labels(pairs.rows, levels[-1].rows, hubs).select(
            "src_label", "dst_label"
        )
        contracted = undirected_pairs(
            contracted.toDF(*EDGE_COLUMNS).filter("src != dst")
        )
        pairs = checkpoint(contracted, num_partitions, n=F.count("*")).replacing(pairs)
    return (
        checkpoint(_resolve_component_labels(levels, rows_per_salt))
        .replacing(pairs, *levels)
        .rows
    )


def _resolve_component_labels(
    levels: list[Saved], rows_per_salt: int | None
) -> DataFrame:
    resolved = None
    for depth, level in reversed(list(enumerate(levels))):
        if resolved is None:
            resolved = level.rows.selectExpr(
                "node", "label AS last", f"{depth} AS depth"
            )
            continue
        parent_labels = resolved.withColumnRenamed("node", "label")
        joined = salted_join(
            level.rows,
            parent_labels,
            "label",
            "left",
            None,
            level.metrics["n"],
            rows_per_salt,
        )
        resolved = joined.selectExpr(
            "node",
            "coalesce(last, label) AS last",
            f"coalesce(depth, {depth}) AS depth",
        )
    return resolved


def _min_neighbour_label(pairs: DataFrame, label: Column) -> DataFrame:
    """Return ``(node, label, degree)`` with the minimum label over each node's incident edges."""
    by_node = explode_endpoints(pairs.withColumn("label", label), "label").groupBy(
        "node"
    )
    return by_node.agg(F.min("label").alias("label"), F.count("*").alias("degree"))


def _join_labels(pairs: DataFrame, labels: DataFrame, hubs: Hubs) -> DataFrame:
    for endpoint in EDGE_COLUMNS:
        endpoint_labels = labels.select("node", "label").toDF(
            endpoint, f"{endpoint}_label"
        )
        pairs = hubs.join(pairs, endpoint_labels, endpoint)
    return pairs


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size, is_trap)`` for strongly connected components.

    A trap is a component with at least one internal edge and no outgoing edges.

    Each pass assigns random labels, then finds for every node the minimum label among the nodes
    that reach it and among the nodes it reaches. If the two are equal, the node is in the same
    component as that label's owner. Other nodes can share a component only if both their labels
    match, so few edges remain for the next pass. Chains that start at a source or end in a sink
    are acyclic and are trimmed. In a large graph, most of the giant component is first contracted
    into a single node.
    """
    with Graph(edges) as graph:
        if graph.size.n_edges < MIN_EDGES_TO_FOLD:
            return _compute_strong_components(graph)
        contraction = contract_giant_component(graph)
    with Graph(contraction.edges) as contracted_graph:
        components = materialize(_compute_strong_components(contracted_graph)).rows
    giant = (
        components.filter(F.col("node") == contraction.stand_in)
        .drop("node")
        .first()
        .asDict()
    )
    merged_nodes = contraction.others.withColumns(
        {name: F.lit(value) for name, value in giant.items()}
    )
    n_merged = F.when(
        F.col("component") == giant["component"], contraction.n_others
    ).otherwise(0)
    return components.unionByName(merged_nodes).withColumn(
        "component_size", F.col("component_size") + n_merged
    )


def _compute_strong_components(whole: Graph) -> DataFrame:
    resolved, remaining_edges = _run_scc_pass(whole, 0)
    pass_results = [resolved]
    while not remaining_edges.isEmpty():
        with Graph(remaining_edges) as subgraph:
            resolved, remaining_edges = _run_scc_pass(subgraph, len(pass_results))
        pass_results.append(resolved)

    labels = whole.nodes.join(
        reduce(DataFrame.union, pass_results), "node", "left"
    ).selectExpr(
        "node", "coalesce(attempt, -1) AS attempt", "coalesce(mark, node) AS mark"
    )
    members = whole.save(assign_component_ids(whole.save(labels).rows)).rows

    triplets = whole.attach_both(whole.edges, members.select("node", "component"))
    by_source = triplets.groupBy(F.col("src_component").alias("component"))
    trap_flags = by_source.agg(
        F.expr("every(src_component = dst_component) AS is_trap")
    )
    traps = whole.save(trap_flags.filter("is_trap")).rows
    sizes = members.filter("node = component").selectExpr(
        "component", "component_size AS count"
    )
    flagged = salted_join(members, traps, "component", "left", key_counts=sizes)
    return flagged.selectExpr(
        "node", "component", "component_size", "is_trap IS TRUE AS is_trap"
    )


def _run_scc_pass(graph: Graph, attempt: int) -> tuple[DataFrame, DataFrame]:
    """Run one pass and return resolved nodes as ``(node, attempt, mark)`` and remaining edges."""
    labels = _propagate_labels(graph, _init_labels(graph, seed=attempt)).select(
        "node", "up", "down"
    )
    resolved = labels.filter("up = down").selectExpr(
        "node", f"{attempt} AS attempt", "up AS mark"
    )
    triplets = graph.attach_both(
        graph.edges.filter("src != dst"), labels.filter("up != down")
    )
    remaining_edges = triplets.filter("src_up = dst_up AND src_down = dst_down")
    return resolved, graph.save(remaining_edges.select(*EDGE_COLUMNS)).rows


def _init_labels(graph: Graph, seed: int) -> DataFrame:
    """Assign a unique label to each node that may be on a cycle.

    The best-connected node (the pivot) gets the minimum label, so the giant component is resolved
    in a single pass.
    """
    candidates = graph.nodes.filter("in_degree > 0 AND out_degree > 0")
    candidates = graph.save(
        candidates.join(_find_dead_end_chains(graph), "node", "left_anti")
    ).rows
    pivot = candidates.orderBy(
        F.desc(F.least("in_degree", "out_degree")), "node"
    ).first()
    pivot_hash = seeded_hash(seed, F.lit(pivot.node if pivot else 0).cast("long"))
    label = seeded_hash(seed, "node").bitwiseXOR(pivot_hash).bitwiseXOR(_MIN_LABEL)
    labels = candidates.select("node", label.alias("own"))
    return labels.selectExpr("*", "own AS up", "own AS down", "true AS moved")


def _find_dead_end_chains(graph: Graph) -> DataFrame:
    """Return each ``node`` whose only path leads forward to a sink or backward to a source."""
    internal_nodes = graph.nodes.filter("in_degree > 0 AND out_degree > 0")
    degree_by_direction = (
        "stack(2, true, out_degree, false, in_degree) AS (forward, degree)"
    )
    chain_nodes = internal_nodes.filter("least(in_degree, out_degree) = 1")
    chain_edges = graph.attach(_add_reverse_edges(graph), chain_nodes, "src")
    chain_edges = chain_edges.filter(
        "if(forward, out_degree, in_degree) = 1"
    ).withColumn("length", F.lit(0))
    terminals = graph.nodes.selectExpr("node AS dst", degree_by_direction).filter(
        "degree = 0"
    )
    chains = resolve_chain_ends(chain_edges, per=["forward"])
    dead_ends = salted_join(
        chains, terminals, ["forward", "dst"], max_rows=graph.size.n_nodes
    )
    return dead_ends.selectExpr("src AS node")


def _add_reverse_edges(graph: Graph) -> DataFrame:
    edges = graph.edges.selectExpr("stack(2, src, dst, true, dst, src, false)")
    return edges.toDF(*EDGE_COLUMNS, "forward")


def _propagate_labels(graph: Graph, labels: DataFrame) -> DataFrame:
    """Propagate each node's minimum upstream and downstream labels into ``up`` and ``down``."""
    adjacency = graph.adjacency(_add_reverse_edges(graph))
    min_label_aggs = [
        F.expr("min(up) FILTER (WHERE forward) AS offer_up"),
        F.expr("min(down) FILTER (WHERE NOT forward) AS offer_down"),
    ]
    # A node is final once both labels are at the global minimum and have already been propagated.
    is_final = (F.greatest("up", "down") == _MIN_LABEL) & ~F.col("moved")
    metrics = {
        "moved": F.avg(F.col("moved").cast("int")),
        "done": F.avg(is_final.cast("int")),
    }
    ckpt = None
    for step in count(1):
        messages = adjacency.send(labels.filter("moved").select("node", "up", "down"))
        candidates = gather(labels, messages, *min_label_aggs)
        if step > STEPS_BEFORE_SHORTCUTS:
            candidates = _apply_pointer_jumping(candidates, labels, graph.size.n_nodes)
        state = candidates.selectExpr(
            "node",
            "own",
            "least(up, offer_up) AS up",
            "least(down, offer_down) AS down",
            "(offer_up < up OR offer_down < down) IS TRUE AS moved",
        )
        ckpt = graph.save(state, **metrics).replacing(ckpt)
        labels = ckpt.rows
        if not ckpt.metrics["moved"]:
            return labels
        if ckpt.metrics["done"] > 0.5 and ckpt.metrics["moved"] < 0.05:
            active = labels.filter(~is_final)
            active_edges = graph.attach_both(graph.edges, active.select("node")).select(
                *EDGE_COLUMNS
            )
            with Graph(graph.save(active_edges).rows) as subgraph:
                return labels.filter(is_final).union(
                    _propagate_labels(subgraph, active)
                )


def _apply_pointer_jumping(
    candidates: DataFrame, labels: DataFrame, n_nodes: int
) -> DataFrame:
    """Update each node's candidate labels with the current label of its label's original owner."""
    for direction in ("up", "down"):
        shortcuts = (
            labels.filter(f"{direction} < own")
            .select("own", direction)
            .toDF(direction, "shortcut")
        )
        label_counts = labels.groupBy(direction).count()
        candidates = salted_join(
            candidates, shortcuts, direction, "left", label_counts, max_rows=n_nodes
        )
        candidates = candidates.withColumn(
            f"offer_{direction}", F.least(f"offer_{direction}", "shortcut")
        )
        candidates = candidates.drop("shortcut")
    return candidates

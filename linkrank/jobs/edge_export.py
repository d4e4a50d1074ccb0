"""Export a graph as edge-list text for tools that only support 32-bit ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import EDGE_COLUMNS, distinct_edges
from linkrank.operators.graph import Graph
from linkrank.plans.ordering import with_positions
from linkrank.plans.skew import salted_join
from linkrank.sources.store import TableStore

MAX_INDEX = 2**31 - 1


def export_edge_list(edges: DataFrame, store: TableStore) -> None:
    """Write the distinct ``(src, dst)`` rows with compact ids, overwriting any previous export.

    The table ``dictionary(node, index)`` maps nodes to zero-based indexes in id order. The text
    files of ``edge_list`` have one ``<follower index> <followed index>`` line per edge. Raises
    ``OverflowError`` before writing anything if the graph has too many nodes.
    """
    with Graph(distinct_edges(edges)) as graph, store.commit() as commit:
        if graph.size.n_nodes - 1 > MAX_INDEX:
            raise OverflowError(
                f"the indexes of {graph.size.n_nodes} nodes do not fit 32 bits"
            )
        numbered_nodes = with_positions(graph.nodes.select("node"), ["node"])
        id_mapping = numbered_nodes.selectExpr("node", "int(position - 1) AS index")
        indexed_edges = graph.attach_both(
            graph.edges, commit.replace("dictionary", id_mapping)
        )
        lines = indexed_edges.select(
            F.concat_ws(" ", "src_index", "dst_index").alias("value")
        )
        commit.replace("edge_list", lines, "text")


def read_edge_export(store: TableStore) -> DataFrame:
    """Read an export as ``(src_index, dst_index, src, dst)``, restoring the original node ids."""
    snapshot = store.latest()
    schema = "src_index int, dst_index int"
    edges = indexed_edges = store.spark.read.csv(
        snapshot.folders("edge_list"), schema, " ", mode="FAILFAST"
    )
    for endpoint in EDGE_COLUMNS:
        index_col = f"{endpoint}_index"
        id_mapping = snapshot.read("dictionary").toDF(endpoint, index_col)
        edges = salted_join(
            edges,
            id_mapping,
            index_col,
            key_counts=indexed_edges.groupBy(index_col).count(),
        )
    return edges.select(*indexed_edges.columns, *EDGE_COLUMNS)

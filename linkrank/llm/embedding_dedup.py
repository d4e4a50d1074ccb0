"""Near-duplicate detection for embeddings using cross-polytope LSH and exact cosine verification.

Within a bucket, the query vectors that probe it (``visitor``) are compared with the indexed vectors
that hash to it (``resident``). Pairs are never materialized as rows: a task returns each vector's
link count and one edge to its local root. To avoid double counting, a link is counted only in the
first hash table in which its two vectors collide. Identical vectors are deduplicated up front, and
skewed buckets are split into tiles to spread them across tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.clusters import min_per_component, find_local_roots
from linkrank.llm.columns import indices, salted_group_join, broadcast_if_small
from linkrank.llm.cross_polytope import CrossPolytopeHash, unit_vectors
from linkrank.llm.workers import concat_ranges, rebatch_by_group
from linkrank.plans.checkpoints import materialize
from linkrank.plans.packing import ship_library

TILE_SIDE = 512

_BUCKET_KEY = ["space", "table", "bucket"]


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    hashing: CrossPolytopeHash | None = None,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same label and dimension, and a cosine similarity of at
    least ``threshold``. Such a pair is found with a probability of about ``recall``, which rises
    with similarity. ``component_id`` is the minimum id in the row's connected component, and
    ``kept`` flags the rows with that id.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null,
    NaN or infinity. Duplicate rows are linked to each other, and each gets its own output row.
    ``component_id`` is null only if all ids in the component are null. Other columns are dropped,
    and an empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    ship_library(embeddings.sparkSession)
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )
    content_hash = F.struct(
        *(F.xxhash64(F.lit(seed), "label", vector) for seed in range(2))
    )
    keyed_df = embeddings.select(
        "vec_id",
        "embedding",
        F.xxhash64("label", F.size(vector)).alias("space"),
        F.when(is_valid, content_hash).alias("content"),
    )

    by_content = keyed_df.filter("content IS NOT NULL").groupBy("content", "space")
    deduped_df = by_content.agg(
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("least"),
        F.count("*").alias("count"),
    )
    nodes_df = materialize(
        deduped_df.withColumn("node", F.monotonically_increasing_id())
    ).rows
    hashing = hashing or _tune_hashing(nodes_df, threshold, recall)
    links_df = materialize(_find_similarity_links(nodes_df, hashing, threshold)).rows

    edges_df = links_df.filter("node != root").selectExpr("node AS src", "root AS dst")
    components_df = (
        nodes_df.select("node", "content", "count")
        .join(min_per_component(nodes_df.select("node", "least"), edges_df), "node")
        .join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .selectExpr("content", "coalesce(n_links, 0) + count - 1 AS n_links", "least")
    )
    valid_df = keyed_df.filter("content IS NOT NULL").select("vec_id", "content")
    labeled_df = salted_group_join(valid_df, components_df, "content", sizes=nodes_df)
    invalid_df = keyed_df.filter("content IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return (
        labeled_df.selectExpr("vec_id", "n_links", "least AS component_id")
        .union(invalid_df)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _tune_hashing(
    nodes_df: DataFrame, threshold: float, recall: float
) -> CrossPolytopeHash:
    spaces_df = nodes_df.groupBy(
        "space", F.size("embedding").alias("dimension")
    ).count()
    n_vectors, dimension = (
        spaces_df.filter("count > 1").agg(F.max("count"), F.max("dimension")).first()
    )
    return CrossPolytopeHash.tuned(n_vectors or 1, dimension or 1, threshold, recall)


def _find_similarity_links(
    nodes_df: DataFrame, hashing: CrossPolytopeHash, threshold: float
) -> DataFrame:
    """Return a ``(node, root, n_links)`` row for each tile in which a vector has links."""

    @F.arrow_udf("array<long>")
    def compute_probes(vectors: pa.Array) -> pa.Array:
        offsets = vectors.offsets.to_numpy()
        values = vectors.values.to_numpy()
        sizes = np.diff(offsets)
        width = hashing.n_tables * hashing.n_probes
        probes = np.zeros((len(vectors), width), np.int64)
        for dimension in np.unique(sizes):
            rows = np.flatnonzero(sizes == dimension)
            matrix = values[concat_ranges(offsets[rows], sizes[rows])].reshape(
                -1, dimension
            )
            probes[rows] = hashing.buckets(matrix).reshape(-1, width)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * width, probes.ravel()
        )

    hashed_df = nodes_df.select("space", "node", "count", "embedding")
    hashed_df = materialize(
        hashed_df.withColumn("probes", compute_probes("embedding"))
    ).rows
    entries_df = (
        hashed_df.select("*", F.posexplode("probes").alias("place", "bucket"))
        .withColumn("table", F.expr(f"place DIV {hashing.n_probes}"))
        .withColumn("at_home", F.col("place") % hashing.n_probes == 0)
    )
    tiles_df = (
        _assign_tiles(entries_df)
        .repartition(*_BUCKET_KEY, "tile")
        .sortWithinPartitions(*_BUCKET_KEY, "tile")
    )
    verify = partial(_verify_candidates, hashing=hashing, threshold=threshold)
    return tiles_df.mapInArrow(verify, "node long, root long, n_links long")


def _assign_tiles(entries_df: DataFrame) -> DataFrame:
    """Replicate each entry to the tiles of its bucket in which it is a query or an indexed vector.

    A bucket's tiles form a grid. A query vector (``visitor``) is replicated across one row, and an
    indexed vector (``resident``) across one column.
    """
    grids_df = entries_df.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.count("*") / TILE_SIDE).alias("n_rows"),
        F.ceil(F.count_if("at_home") / TILE_SIDE).alias("n_columns"),
    )
    sized_df = entries_df.join(
        broadcast_if_small(grids_df.filter("n_rows > 1")), _BUCKET_KEY, "left"
    )
    sized_df = sized_df.fillna(1, ["n_rows", "n_columns"]).filter("n_columns > 0")
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row = F.pmod(F.xxhash64("node"), n_rows)
    column = F.pmod(F.xxhash64("node"), n_columns)
    query_tiles = F.transform(indices(n_columns), lambda j: row * n_columns + j)
    index_tiles = F.transform(indices(n_rows), lambda i: i * n_columns + column)
    tiles = F.when(F.col("at_home"), F.array_union(query_tiles, index_tiles)).otherwise(
        query_tiles
    )
    return sized_df.withColumn("tile", F.explode(tiles)).select(
        *_BUCKET_KEY,
        *("tile", "node", "count", "embedding"),
        (F.expr("tile DIV n_columns") == row).alias("visitor"),
        (F.col("at_home") & (F.col("tile") % n_columns == column)).alias("resident"),
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], hashing: CrossPolytopeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, [*_BUCKET_KEY, "tile"]):
        nodes, counts, tables, is_query, is_indexed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("node", "count", "table", "visitor", "resident")
        )
        offsets = batch["embedding"].offsets.to_numpy()
        values = batch["embedding"].values.to_numpy()
        roots = nodes.copy()
        n_links = np.zeros_like(counts)
        for start, end in zip(bounds[:-1], bounds[1:]):
            query_rows = np.flatnonzero(is_query[start:end])
            indexed_rows = np.flatnonzero(is_indexed[start:end])
            if end - start < 2 or not len(indexed_rows):
                continue
            vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
            normalized = unit_vectors(vectors)
            is_similar = (
                normalized[query_rows] @ normalized[indexed_rows].T >= threshold
            )
            left, right = np.nonzero(is_similar & (query_rows[:, None] != indexed_rows))
            if not len(left):
                continue
            # Rehashing the few linked vectors is cheaper than shuffling the probes of every vector.
            left, right, linked = _reindex_pairs(
                query_rows[left], indexed_rows[right], end - start
            )
            probes = hashing.buckets(vectors[linked])
            linked = start + linked
            left, right = _deduplicate_pairs(
                left, right, nodes[linked], probes, tables[start]
            )
            np.add.at(n_links, linked[left], counts[linked[right]])
            np.add.at(n_links, linked[right], counts[linked[left]])
            roots[linked] = nodes[linked[find_local_roots(len(linked), left, right)]]
        result = pa.record_batch({"node": nodes, "root": roots, "n_links": n_links})
        yield result.filter(n_links > 0)


def _reindex_pairs(
    left: np.ndarray, right: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs reindexed over the rows that appear in any pair, and those rows' indices."""
    is_paired = np.zeros(n_rows, bool)
    is_paired[left] = is_paired[right] = True
    new_indices = np.cumsum(is_paired) - 1
    return new_indices[left], new_indices[right], np.flatnonzero(is_paired)


def _deduplicate_pairs(
    query_rows: np.ndarray,
    indexed_rows: np.ndarray,
    nodes: np.ndarray,
    probes: np.ndarray,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the pairs that already collided in an earlier hash table.

    If two vectors probe each other's bucket, keep only the pair whose query has the smaller node id.
    """

    def collides(
        queries: np.ndarray, targets: np.ndarray, table_index: int
    ) -> np.ndarray:
        return (probes[queries, table_index] == probes[targets, table_index, :1]).any(
            axis=1
        )

    for earlier in range(table):
        is_new = ~collides(query_rows, indexed_rows, earlier) & ~collides(
            indexed_rows, query_rows, earlier
        )
        query_rows = query_rows[is_new]
        indexed_rows = indexed_rows[is_new]
    is_canonical = (nodes[query_rows] < nodes[indexed_rows]) | ~collides(
        indexed_rows, query_rows, table
    )
    return query_rows[is_canonical], indexed_rows[is_canonical]

"""Skew joins that spread the rows of a hot key across many tasks.

AQE cannot split a skewed join when one side comes directly from an aggregation on the join key,
which is the common case in graph workloads. Hot keys are therefore salted explicitly: their rows
get a hash-based salt, and the matching row on the other side is replicated once per salt.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.sources.tables import create_small_dataframe

SALT_COLUMN = "_salt"

# Only the most frequent keys are salted, which bounds the size of the broadcast. Any other key
# accounts for at most 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 20_000
MAX_SALTS = 100_000
ROWS_PER_SALT = 10_000
ROWS_PER_BLOCK = 500


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    max_rows: float = math.inf,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join distinct but skewed ``rows`` with a ``lookup`` table that has few rows per key.

    ``how`` must be an inner or left join type. Hot keys are detected within the same lazy plan,
    using ``key_counts`` (the key columns and ``count``) if provided. A key is hot if it has more
    than ``rows_per_salt`` rows (default ``ROWS_PER_SALT``). Salting is skipped if ``max_rows``, a
    known upper bound on the row count, is too small for any key to be hot.
    """
    keys = [on] if isinstance(on, str) else list(on)
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    if max_rows <= rows_per_salt:
        return rows.join(lookup, keys, how)
    if key_counts is None:
        key_counts = rows.groupBy(*keys).count()
    skewed_counts = key_counts.filter(F.col("count") > rows_per_salt)
    hot_keys = _select_hot_keys(
        skewed_counts, keys, F.col("count"), _n_salts=_num_salts("count", rows_per_salt)
    )
    return (
        _salt_rows(rows, hot_keys, keys)
        .join(_replicate_rows(lookup, hot_keys, keys), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join two deduplicated tables where a key may be skewed on both sides.

    Both sides of a hot key are split into blocks, and each pair of blocks gets its own join key.
    ``key_counts``, if provided, contains the key columns, ``n_left`` and ``n_right``.
    """
    keys = list(keys)
    if key_counts is None:
        tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
            right.selectExpr(*keys, "false")
        )
        key_counts = tagged_keys.groupBy(*keys).agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
    hot_keys = _select_hot_keys(
        key_counts.filter(F.greatest("n_left", "n_right") > ROWS_PER_BLOCK),
        keys,
        F.expr("(n_left + 1d) * (n_right + 1)"),
        _left=_num_salts("n_left", ROWS_PER_BLOCK),
        _right=_num_salts("n_right", ROWS_PER_BLOCK),
    )

    def assign_blocks(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        own_block = _deterministic_salt(df, F.coalesce(own_col, F.lit(1))).alias(
            own_col
        )
        other_block = _explode_salts(F.coalesce(other_col, F.lit(1))).alias(other_col)
        return df.join(hot_keys, keys, "left").select(
            *df.columns, own_block, other_block
        )

    block_cols = ["_left", "_right"]
    return (
        assign_blocks(left, *block_cols)
        .join(assign_blocks(right, *block_cols[::-1]), keys + block_cols)
        .drop(*block_cols)
    )


@dataclass(frozen=True)
class Hubs:
    """The high-degree nodes of a graph, computed once for reuse across iterations.

    ``salts`` holds each hub's ``node`` and salt count, or is None if there are no hubs.
    """

    salts: DataFrame | None = None

    @classmethod
    def above(cls, nodes: DataFrame, degree: Column, threshold: int) -> "Hubs":
        """Find nodes whose degree exceeds the threshold, and the salt count to bring each under it."""
        degrees = nodes.select("node", degree.alias("degree")).filter(
            F.col("degree") > threshold
        )
        top_nodes = degrees.orderBy(F.desc("degree"), "node").limit(MAX_HOT_KEYS)
        if not (
            hubs := top_nodes.select("node", _num_salts("degree", threshold)).collect()
        ):
            return cls()
        return cls(
            create_small_dataframe(
                nodes.sparkSession, hubs, "node long, _n_salts int"
            ).coalesce(1)
        )

    def __bool__(self) -> bool:
        return self.salts is not None

    def split(self, rows: DataFrame, key: str) -> DataFrame:
        """Assign each row one of its key's salts."""
        return _salt_rows(rows, self._keyed_by(key), [key])

    def repeat(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return _replicate_rows(rows, self._keyed_by(key), [key])

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        strategy: str = "shuffle_hash",
    ) -> DataFrame:
        """Like :func:`salted_join`, but on a node ID column and with the given join strategy hint."""
        if not self:
            return rows.join(lookup.hint(strategy), key)
        replicated_lookup = self.repeat(lookup, key).hint(strategy)
        return (
            self.split(rows, key)
            .join(replicated_lookup, [key, SALT_COLUMN])
            .drop(SALT_COLUMN)
        )

    def _keyed_by(self, key: str) -> DataFrame:
        return F.broadcast(self.salts.withColumnRenamed("node", key))


def _salt_rows(rows: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    salt = _deterministic_salt(rows, F.expr("coalesce(_n_salts, 1)"))
    return rows.join(hot_keys, keys, "left").select(
        *rows.columns, salt.alias(SALT_COLUMN)
    )


def _replicate_rows(rows: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    salts = _explode_salts(F.expr("coalesce(_n_salts, 1)"))
    return rows.join(hot_keys, keys, "left").select(
        *rows.columns, salts.alias(SALT_COLUMN)
    )


def _select_hot_keys(
    counts: DataFrame, keys: list[str], load: Column, **columns: Column
) -> DataFrame:
    """Broadcast the top MAX_HOT_KEYS non-null keys by ``load``, with the given columns added."""
    for key in keys:
        counts = counts.filter(F.col(key).isNotNull())
    top_keys = counts.orderBy(load.desc(), *keys).limit(MAX_HOT_KEYS)
    return F.broadcast(top_keys.withColumns(columns).select(*keys, *columns))


def _num_salts(count_col: str, rows_per_salt: int) -> Column:
    return F.expr(
        f"int(least(greatest(ceil(`{count_col}` / {rows_per_salt}), 1), {MAX_SALTS}))"
    )


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def _deterministic_salt(rows: DataFrame, n_salts: Column) -> Column:
    """Return a salt that is stable across task retries. Skips floats, which may differ on recompute."""
    hash_cols = [
        name for name, dtype in rows.dtypes if dtype not in ("double", "float")
    ]
    return F.pmod(F.xxhash64(*hash_cols), n_salts).cast("int")

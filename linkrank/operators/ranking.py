"""Iterative PageRank-style influence ranking.

Nodes with an outgoing edge start at rank 1. Each iteration sets a node's rank to
``reset + (1 - reset) * sum(rank / out_degree)`` over its ranked followers. This differs from
textbook PageRank in three ways:

* Ranks are not normalized by the number of nodes.
* A node that receives no contributions becomes unranked and stops contributing.
* A sink either redistributes its rank to its followers (backlinks) or does not propagate it.

Several ranking variants can run in one loop. Each is a column of the node table, so they share
the cached edges and every shuffle while keeping their own stopping criteria.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any, NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import null_to_zero
from linkrank.operators.blocks import Blocks, add_known
from linkrank.operators.edges import distinct_edges
from linkrank.operators.ranks import (
    COMPUTED_DIGITS,
    DEFAULT_RESET,
    TOP_LIST_SIZE,
    compare_top_lists,
    apply_damping,
    top_ranked,
)
from linkrank.operators.tiles import PackedGraph, distinct_pairs
from linkrank.plans.checkpoints import (
    LocalCheckpoint,
    Saved,
    checkpoint,
    hold,
    is_local_checkpoint_lost,
    materialize,
)
from linkrank.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Reliable checkpoint interval when only the final ranks are needed. Limits how many iterations
# are recomputed if both replicas of a local checkpoint are lost.
ITERATIONS_PER_CHECKPOINT = 13


@dataclass(frozen=True)
class RankOptions:
    """Configuration for one ranking variant.

    Attributes:
        backlinks: whether to add reverse edges from sinks to their followers.
        tolerance: stop after the first iteration whose maximum rank change is below this value.
            It is absolute, so the default only suits the top ranks of a large graph.
        max_iter: maximum number of iterations.
        reset: base rank added to a node's damped contributions.
        weight: edge column of positive weights used to distribute a node's rank. Edges with a
            null weight are excluded from this variant.
    """

    backlinks: bool = True
    tolerance: float = 30.0
    max_iter: int = 25
    reset: float = DEFAULT_RESET
    weight: str | None = None

    def __post_init__(self):
        if not self.tolerance >= 0:
            raise ValueError(f"tolerance must not be negative, got {self.tolerance}")
        if self.max_iter < 0:
            raise ValueError(f"max_iter must not be negative, got {self.max_iter}")
        if not 0 <= self.reset <= 1:
            raise ValueError(f"reset must lie between 0 and 1, got {self.reset}")


class IterationProgress(NamedTuple):
    """Metrics for one variant after an iteration. The initial vector has no ``delta``."""

    iteration: int
    delta: float | None
    n_ranked: int
    total_rank: float
    sink_rank: float

    def converged(self, options: RankOptions) -> bool:
        """Whether the largest change was below the tolerance."""
        return self.delta is not None and self.delta < options.tolerance

    def is_final(self, options: RankOptions) -> bool:
        """Return whether the variant has met a stopping criterion."""
        return (
            self.converged(options)
            or self.iteration >= options.max_iter
            or not self.n_ranked
        )


Trace = Mapping[str, tuple[IterationProgress, ...]]


@dataclass(frozen=True)
class Ranking:
    """The state of all variants after an iteration.

    Attributes:
        nodes: every node with its degrees and one rank column per variant, null if unranked.
        trace: each variant's progress history, oldest first.
    """

    nodes: DataFrame
    trace: Trace

    def progress(self, variant: str = "rank") -> IterationProgress:
        """Return the latest progress of a variant."""
        return self.trace[variant][-1]

    def ranks(self, variant: str = "rank") -> DataFrame:
        """Return ``(node, rank)`` for the ranked nodes of a variant."""
        return self.nodes.select("node", F.col(variant).alias("rank")).filter(
            "rank IS NOT NULL"
        )

    def top(self, variant: str = "rank", k: int = TOP_LIST_SIZE) -> DataFrame:
        """Return ``(position, node, rank)`` for the top ``k`` nodes of a variant."""
        return top_ranked(self.ranks(variant), k, digits=COMPUTED_DIGITS)

    def top_lists(self, k: int = TOP_LIST_SIZE) -> DataFrame:
        """Return ``(variant, position, node, rank)`` for the top ``k`` nodes of every variant."""
        ranks = self.nodes.unpivot("node", list(self.trace), "variant", "rank")
        return top_ranked(
            ranks.filter("rank IS NOT NULL"), k, ["variant"], COMPUTED_DIGITS
        )

    def deltas(self, variant: str = "rank") -> DataFrame:
        """``(iteration, delta)``: the largest change in each iteration of a variant."""
        rows = [(step.iteration, step.delta) for step in self.trace[variant][1:]]
        return create_small_dataframe(
            self.nodes.sparkSession, rows, "iteration int, delta double"
        )


class _VariantColumns:
    """Column names and expressions for one variant over the node and edge tables."""

    def __init__(self, name: str, options: RankOptions, weighted: bool):
        if not name.isidentifier() or name in ("node", "in_degree", "out_degree"):
            raise ValueError(f"{name!r} cannot name a column of ranks")
        self.name = name
        self.options = options
        self.weight = f"weight_{name}" if weighted else None
        incoming, outgoing = (
            null_to_zero(f"{direction}_{self.weight or 'degree'}")
            for direction in ("in", "out")
        )
        self.is_sink = (outgoing == 0) & (incoming > 0)
        # Total edge weight a node's rank is divided by; null if the node does not contribute.
        self.divisor = F.when(outgoing > 0, outgoing)
        if options.backlinks:
            self.divisor = self.divisor.when(incoming > 0, incoming)
        self.usual_start = F.when(self.divisor.isNotNull(), 1.0)

    def measures(self, rank: Column) -> dict[str, Column]:
        """Return the aggregate expressions over a rank vector that :meth:`progress` needs."""
        return {
            f"n_ranked_{self.name}": F.count(rank),
            f"total_rank_{self.name}": null_to_zero(F.sum(rank)),
            f"sink_rank_{self.name}": null_to_zero(F.sum(F.when(self.is_sink, rank))),
        }

    def progress(self, iteration: int, metrics: Mapping[str, Any]) -> IterationProgress:
        """Extract this variant's progress from the collected metrics."""
        values = (
            metrics.get(f"{field}_{self.name}")
            for field in IterationProgress._fields[1:]
        )
        return IterationProgress(iteration, *values)


class _RankUpdate:
    """One iteration for the active variants. Ranks of finished variants pass through unchanged.

    A block has one rank column per variant, with NaN for unranked nodes. Its constants are the
    variants' divisors, followed by their sink flags.
    """

    def __init__(
        self, variants: list[_VariantColumns], active_variants: list[_VariantColumns]
    ):
        self._names = [variant.name for variant in variants]
        self._resets = np.array([variant.options.reset for variant in variants], float)
        self._running = np.array([variant in active_variants for variant in variants])

    def apply(
        self, blocks: Blocks, ranks: DataFrame, checkpoint_fn: Callable
    ) -> Saved | LocalCheckpoint:
        """Run the iteration, collecting metrics while the result is checkpointed."""
        metric_exprs = {}
        for index, name in enumerate(self._names):
            delta, n_ranked, total_rank, sink_rank = (
                f"figures[{4 * index + offset}]" for offset in range(4)
            )
            metric_exprs |= {
                f"delta_{name}": F.expr(f"max({delta})"),
                f"n_ranked_{name}": F.expr(f"sum(bigint({n_ranked}))"),
                f"total_rank_{name}": F.expr(f"sum({total_rank})"),
                f"sink_rank_{name}": F.expr(f"sum({sink_rank})"),
            }
        return blocks.step(
            ranks,
            self._shares,
            add_known,
            self._updated,
            save=checkpoint_fn,
            **metric_exprs,
        )

    def _shares(self, ranks: np.ndarray, constants: np.ndarray) -> np.ndarray:
        divisors, _ = np.hsplit(constants, 2)
        return np.where(self._running, ranks / divisors, np.nan)

    def _updated(
        self,
        old_ranks: np.ndarray,
        constants: np.ndarray,
        positions: np.ndarray,
        contribution_sums: np.ndarray,
    ) -> tuple[np.ndarray, list[float]]:
        new_ranks = np.full(old_ranks.shape, np.nan)
        new_ranks[positions] = apply_damping(contribution_sums, self._resets)
        new_ranks = np.where(self._running, new_ranks, old_ranks)
        metrics = []
        for before, after, is_sink in zip(
            old_ranks.T, new_ranks.T, np.hsplit(constants, 2)[1].T
        ):
            is_ranked = ~np.isnan(after)
            rank = np.where(is_ranked, after, 0)
            change = np.abs(rank - np.where(np.isnan(before), 0, before))
            metrics += [
                change.max(),
                is_ranked.sum(),
                rank.sum(),
                rank[is_sink > 0].sum(),
            ]
        return new_ranks, metrics


class Ranker:
    """Runs named ranking variants over deduplicated edges. Use as a context manager."""

    def __init__(self, edges: DataFrame, variants: Mapping[str, RankOptions]):
        weighted = any(options.weight for options in variants.values())
        self._variants = [_VariantColumns(*item, weighted) for item in variants.items()]
        weights, metric_exprs = {}, {}
        for variant in self._variants:
            metric_exprs |= variant.measures(variant.usual_start)
            if weighted:
                weight_col = variant.options.weight
                weights[variant.weight] = F.col(weight_col) if weight_col else F.lit(1)
        edges = edges.withColumns(weights).select("src", "dst", *weights)
        self._open = ExitStack()
        self.graph = self._open.enter_context(
            PackedGraph(edges, list(weights), **metric_exprs)
        )

    def iterations(
        self,
        start: DataFrame | None = None,
        completed: int = 0,
        delta: float | None = None,
        keep: bool = False,
    ) -> Iterator[Ranking]:
        """Yield the initial state and then each iteration's result, until all variants stop.

        Args:
            start: initial ``(node, rank)`` rows. Other nodes get the default initial rank.
            completed: number of iterations that produced ``start``, when resuming a run. Nodes
                missing from ``start`` are then treated as unranked and are not reinitialized.
            delta: maximum rank change in the last completed iteration.
            keep: retain every iteration's checkpoint. Otherwise each result is only readable
                until the next one is ready.
        """
        nodes, metrics = self._start(start, resumed=completed > 0)
        metrics = metrics | {
            f"delta_{variant.name}": delta for variant in self._variants
        }
        trace = {v.name: (v.progress(completed, metrics),) for v in self._variants}
        variant_names, state = list(trace), None
        while True:
            yield Ranking(nodes, dict(trace))
            if not self._running(trace):
                return
            previous_state = state or self._blocks.start(
                nodes.select("node", *variant_names)
            )
            retain_previous = keep and state is not None
            state, trace = self._iterate(previous_state.rows, trace, checkpoint)
            if not retain_previous:
                previous_state.discard()
            nodes = self._blocks.nodes_with(state.rows, variant_names)

    def run(self, start: DataFrame | None = None) -> Ranking:
        """Return the final result of :meth:`iterations`, skipping most intermediate writes."""
        initial = next(self.iterations(start))
        if not self._running(trace := initial.trace):
            return initial
        state = self._blocks.start(initial.nodes.select("node", *trace))
        while self._running(trace):
            try:
                next_state, trace = self._iterate_in_memory(state.rows, trace)
            except (Py4JJavaError, PySparkException) as error:
                if not is_local_checkpoint_lost(error):
                    raise
                log.warning(
                    "ranks were lost with an executor; going on from the last checkpoint"
                )
                next_state, trace = self._iterate(state.rows, trace, checkpoint)
            state = next_state.replacing(state)
        return Ranking(self._blocks.nodes_with(state.rows, list(trace)), trace)

    def __enter__(self) -> "Ranker":
        return self

    def __exit__(self, *exc_info) -> None:
        self._open.close()

    @cached_property
    def _blocks(self) -> Blocks:
        """The block-partitioned edges, including the backlinks required by any variant."""
        variants = self._variants
        constants = [v.divisor for v in variants] + [v.is_sink for v in variants]
        blocks = Blocks(
            self.graph,
            value_bytes=8 * len(variants),
            constants=[constant.cast("double") for constant in constants],
            weights=[v.weight for v in variants if v.weight],
            backlinks=[
                v.is_sink if v.options.backlinks else F.lit(False) for v in variants
            ],
            summed=True,
        )
        return self._open.enter_context(blocks)

    def _running(self, trace: Trace) -> list[_VariantColumns]:
        return [v for v in self._variants if not trace[v.name][-1].is_final(v.options)]

    def _iterate(
        self, ranks: DataFrame, trace: Trace, checkpoint_fn: Callable
    ) -> tuple[Saved | LocalCheckpoint, Trace]:
        """Run one iteration and return the updated ranks and trace."""
        active_variants = self._running(trace)
        updated_trace = dict(trace)
        state = _RankUpdate(self._variants, active_variants).apply(
            self._blocks, ranks, checkpoint_fn
        )
        for variant in active_variants:
            progress = variant.progress(
                trace[variant.name][-1].iteration + 1, state.metrics
            )
            updated_trace[variant.name] += (progress,)
            log.info("%s, iteration %d: largest change %s", variant.name, *progress[:2])
        return state, updated_trace

    def _iterate_in_memory(self, ranks: DataFrame, trace: Trace) -> tuple[Saved, Trace]:
        """Iterate in memory until the next reliable checkpoint and return its ranks and trace."""
        with ExitStack() as cleanup:
            for _ in range(ITERATIONS_PER_CHECKPOINT):
                local_checkpoint, trace = self._iterate(ranks, trace, hold)
                cleanup.close()
                cleanup.callback(local_checkpoint.discard)
                ranks = local_checkpoint.rows
                if not self._running(trace):
                    break
            return self._blocks.secure(ranks), trace

    def _start(
        self, start_ranks: DataFrame | None, resumed: bool
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the node table with the initial rank vectors, and their metrics."""
        default_ranks = {
            variant.name: variant.usual_start for variant in self._variants
        }
        if start_ranks is None:
            return self.graph.nodes.withColumns(default_ranks), self.graph.metrics
        rank_exprs, metric_exprs = {}, {}
        for variant in self._variants:
            fallback = F.lit(None) if resumed else variant.usual_start
            rank_exprs[variant.name] = F.coalesce("given rank", fallback)
            metric_exprs |= variant.measures(F.col(variant.name))
        start_ranks = start_ranks.select("node", F.col("rank").alias("given rank"))
        nodes = self.graph.nodes.join(start_ranks, "node", "left").withColumns(
            rank_exprs
        )
        materialized = materialize(nodes.drop("given rank"), **metric_exprs)
        return materialized.rows, materialized.metrics


def rank_variants(
    edges: DataFrame,
    variants: Mapping[str, RankOptions],
    start: DataFrame | None = None,
) -> Ranking:
    """Run the named variants to completion over deduplicated edges, in a single loop."""
    with Ranker(edges, variants) as ranker:
        return ranker.run(start)


def rank_with_and_without_backlinks(edges: DataFrame, **options) -> Ranking:
    """Rank deduplicated edges with backlinks (``rank_with``) and without (``rank_without``)."""
    variants = {
        "rank_with": RankOptions(backlinks=True, **options),
        "rank_without": RankOptions(backlinks=False, **options),
    }
    return rank_variants(edges, variants)


def rank_nodes(edges: DataFrame, **options) -> DataFrame:
    """Return ``(node, rank)`` for every node that is ranked after the final iteration.

    Like the functions below, this takes raw ``(src, dst)`` rows and the ``backlinks``,
    ``tolerance``, ``max_iter`` and ``reset`` options of :class:`RankOptions`.
    """
    edges = distinct_edges(edges, collapse=distinct_pairs)
    return rank_variants(edges, {"rank": RankOptions(**options)}).ranks()


def convergence_trace(edges: DataFrame, **options) -> DataFrame:
    """Return the maximum rank change per iteration as ``(iteration, delta)``, numbered from 1."""
    edges = distinct_edges(edges, collapse=distinct_pairs)
    return rank_variants(edges, {"rank": RankOptions(**options)}).deltas()


def rank_history(edges: DataFrame, **options) -> DataFrame:
    """Return ``(iteration, node, rank)`` for every iteration, with 0 as the initial state."""
    edges = distinct_edges(edges, collapse=distinct_pairs)
    with Ranker(edges, {"rank": RankOptions(**options)}) as ranker:
        return union_iterations(list(ranker.iterations(keep=True)))


def union_iterations(rankings: list[Ranking]) -> DataFrame:
    """Union the retained results of a single ranking into ``(iteration, node, rank)``."""
    vectors = [
        ranking.ranks().select(
            F.lit(ranking.progress().iteration).alias("iteration"), "*"
        )
        for ranking in rankings
    ]
    return reduce(DataFrame.unionByName, vectors)


def compare_backlinks(edges: DataFrame, k: int = TOP_LIST_SIZE, **options) -> DataFrame:
    """Label the top ``k`` nodes of both rankings ``common``, ``only_with`` or ``only_without``."""
    ranking = rank_with_and_without_backlinks(
        distinct_edges(edges, collapse=distinct_pairs), **options
    )
    return compare_top_lists(
        ranking.top("rank_with", k), ranking.top("rank_without", k)
    )

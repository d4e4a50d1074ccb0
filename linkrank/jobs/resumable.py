"""A ranking job that checkpoints each iteration so it can resume after an application restart."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import distinct_edges
from linkrank.operators.ranking import Ranker, RankOptions
from linkrank.sources.store import TableStore

log = logging.getLogger(__name__)


def rank_resumably(
    edges: DataFrame, store: TableStore, stop_after: int | None = None, **options
) -> DataFrame | None:
    """Compute ranks from ``(src, dst)`` rows, resuming from the last committed iteration.

    Each iteration commits its ranks (table ``latest_iteration``) together with its number and
    maximum rank change, so a partially written iteration is recomputed and a converged run does
    not iterate further. The final iteration also commits ``ranks``.

    Args:
        edges: the graph, which must be the same on every restart; a different one is rejected.
        store: where the iterations and the result are saved.
        stop_after: pause after this iteration, for instance to fit a maintenance window.
        options: see :class:`RankOptions`. A restart may change ``tolerance`` and ``max_iter``.

    Returns:
        The final ``(node, rank)``, or None if the run was paused.
    """
    rank_options = RankOptions(**options)
    with Ranker(distinct_edges(edges), {"rank": rank_options}) as ranker:
        checksum = ranker.graph.edges.agg(F.bit_xor(F.xxhash64("src", "dst"))).first()[
            0
        ]
        fingerprint = {
            "edges": checksum,
            "backlinks": rank_options.backlinks,
            "reset": rank_options.reset,
        }
        snapshot = store.latest()
        if snapshot.notes.get("run", fingerprint) != fingerprint:
            raise ValueError(
                f"{store.path} holds a run on other edges or with other options"
            )
        if snapshot.notes.get("finished_with") == asdict(rank_options):
            return snapshot.read("ranks")

        last_iteration = snapshot.notes.get("iteration", 0)
        if last_iteration > rank_options.max_iter:
            raise ValueError(
                f"{store.path} is already past iteration {rank_options.max_iter}"
            )
        log.info("starting after iteration %d", last_iteration)
        initial_ranks = snapshot.read("latest_iteration") if last_iteration else None
        for ranking in ranker.iterations(
            initial_ranks, last_iteration, snapshot.notes.get("delta")
        ):
            progress = ranking.progress()
            iteration, is_final = progress.iteration, progress.is_final(rank_options)
            if is_final or iteration > last_iteration:
                metadata = {
                    "run": fingerprint,
                    "iteration": iteration,
                    "delta": progress.delta,
                }
                final_options = asdict(rank_options) if is_final else None
                with store.commit(**metadata, finished_with=final_options) as commit:
                    ranks = commit.replace("latest_iteration", ranking.ranks())
                    if is_final:
                        return commit.replace("ranks", ranks)
            if stop_after is not None and iteration >= stop_after:
                break
    return None

"""Queries that run the batch jobs on the input tables and write to scratch stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.crawl_merge import merge_edge_files, init_crawl_table
from linkrank.jobs.edge_export import export_edge_list, read_edge_export
from linkrank.jobs.follow_history import write_follow_history
from linkrank.jobs.follow_merge import (
    read_current_edges,
    merge_follow_changes,
    init_follow_table,
)
from linkrank.jobs.influencers import (
    compare_rankings,
    find_top_influencers,
    load_edge_list,
)
from linkrank.jobs.rank_import import import_ranks
from linkrank.jobs.rank_refresh import refresh_ranks, init_rank_table
from linkrank.jobs.resumable import rank_resumably
from linkrank.operators import ranking
from linkrank.plans.checkpoints import create_scratch_dir
from linkrank.queries import sql
from linkrank.queries.inputs import (
    read_valid_edges,
    read_latest_ranks,
    create_scratch_store,
)
from linkrank.queries.sql import (
    BOTH_RANKINGS,
    CHANGES,
    CURRENT_EDGES,
    EDGES,
    LINE_EDGES,
    RUNS,
)
from linkrank.sources import reports
from linkrank.sources.edge_files import write_lines
from linkrank.sources.replay import split_events_into_batches, round_trip_text_files
from linkrank.sources.tables import read_table

MERGE_BATCHES = 2


def _export_edge_lines(spark: SparkSession, data_dir: str) -> str:
    """Write the raw crawled lines as text files to a scratch directory and return its path."""
    output_dir = create_scratch_dir(spark).path
    write_lines(read_table(spark, data_dir, "edge_lines"), output_dir)
    return output_dir


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawled files into a typed edge table, quarantining invalid lines."""
    return load_edge_list(
        spark, _export_edge_lines(spark, data_dir), create_scratch_store(spark).path
    )


READ_EDGE_LIST_SQL = (
    f"WITH {sql.PARSED_LINES} SELECT src, dst FROM parsed WHERE is_valid"
)


def top_influencers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked accounts in the crawled files, with backlinks from sinks."""
    return find_top_influencers(
        spark, _export_edge_lines(spark, data_dir), create_scratch_store(spark).path
    )


TOP_INFLUENCERS_JOB_SQL = (
    f"WITH RECURSIVE {LINE_EDGES}, {sql.ranking()} SELECT * FROM ranks_top"
)


def top_influencers_no_backlinks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked accounts in the crawled files, with sinks propagating no rank."""
    input_dir = _export_edge_lines(spark, data_dir)
    return find_top_influencers(
        spark, input_dir, create_scratch_store(spark).path, backlinks=False
    )


TOP_INFLUENCERS_NO_BACKLINKS_JOB_SQL = f"""
WITH RECURSIVE {LINE_EDGES}, {sql.ranking(backlinks=False)} SELECT * FROM ranks_top"""


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking job's debug output: each account's rank after every iteration."""
    store = create_scratch_store(spark)
    find_top_influencers(
        spark, _export_edge_lines(spark, data_dir), store.path, debug=True
    )
    return store.read("history")


RANK_HISTORY_SQL = f"""
WITH RECURSIVE {LINE_EDGES}, {sql.ranking()}
SELECT iteration, node, rank FROM ranks_steps WHERE iteration <= (FROM ranks_stop)"""


def compare_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top ten accounts in the crawled files with and without backlinks."""
    return compare_rankings(
        spark, _export_edge_lines(spark, data_dir), create_scratch_store(spark).path
    )


_COMPARISON_SELECT = """
SELECT node,
       CASE WHEN b.position IS NULL THEN 'only_with' WHEN a.position IS NULL THEN 'only_without'
            ELSE 'common' END AS membership,
       a.position AS position_with, b.position AS position_without
FROM repaired_top a FULL JOIN plain_top b USING (node)"""

COMPARE_BACKLINKS_SQL = (
    f"WITH RECURSIVE {LINE_EDGES}, {BOTH_RANKINGS} {_COMPARISON_SELECT}"
)


def write_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backlink comparison for the stored edge table as JSON and read it back."""
    comparison_df = ranking.compare_backlinks(read_valid_edges(spark, data_dir))
    store = reports.write_comparison(
        comparison_df, create_scratch_store(spark).path, "json"
    )
    return store.read("comparison")


WRITE_COMPARISON_SQL = f"WITH RECURSIVE {EDGES}, {BOTH_RANKINGS} {_COMPARISON_SELECT}"


def write_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest stored ranks as a table and a sorted report, then read the report back."""
    store = reports.write_ranks(
        read_latest_ranks(spark, data_dir), create_scratch_store(spark).path
    )
    return reports.read_rank_report(spark, store.path)


WRITE_RANKS_SQL = f"WITH {RUNS} SELECT position AS line_no, node, rank FROM latest"


def rank_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten ranking iterations, stopping after the fourth and then resuming."""
    store = create_scratch_store(spark)
    edges_df = read_valid_edges(spark, data_dir)
    rank_resumably(edges_df, store, stop_after=4, tolerance=0, max_iter=10)
    return rank_resumably(edges_df, store, tolerance=0, max_iter=10)


RANK_RESUME_JOB_SQL = f"""
WITH RECURSIVE {EDGES}, {sql.ranking(tolerance=0, max_iter=10)} SELECT node, rank FROM ranks"""


def edge_file_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all crawled files into the stored edge table in batches and return the result."""
    store = create_scratch_store(spark)
    init_crawl_table(read_valid_edges(spark, data_dir), store)
    file_batch_id = F.pmod(F.hash("file_name"), F.lit(MERGE_BATCHES))
    lines_df = round_trip_text_files(read_table(spark, data_dir, "edge_lines"))
    for batch_id in range(MERGE_BATCHES):
        merge_edge_files(lines_df.filter(file_batch_id == batch_id), store)
    return store.read("edges")


EDGE_FILE_MERGE_JOB_SQL = f"""
WITH {EDGES}, {sql.PARSED_LINES},
crawled AS (SELECT src, dst, min(file_name) AS first_file FROM parsed WHERE is_valid GROUP BY ALL)
SELECT src, dst,
       CASE WHEN first_file IS NULL THEN 'stored' WHEN edges.src IS NULL THEN 'crawled'
            ELSE 'both' END AS origin,
       first_file
FROM edges FULL JOIN crawled USING (src, dst)"""


def follow_change_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored edge table in arrival order and return the result."""
    store = create_scratch_store(spark)
    init_follow_table(read_valid_edges(spark, data_dir), store)
    for batch_df in split_events_into_batches(
        read_table(spark, data_dir, "follow_events"), MERGE_BATCHES
    ):
        merge_follow_changes(batch_df, store)
    return read_current_edges(store)


FOLLOW_CHANGE_MERGE_JOB_SQL = f"""
WITH {EDGES}, {CHANGES}, {CURRENT_EDGES}
SELECT src, dst, make_timestamp(micros) AS followed_at FROM current_edges"""


def rank_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the latest stored ranks against the current graph and return the change log."""
    store = create_scratch_store(spark)
    init_rank_table(read_latest_ranks(spark, data_dir), store)
    return refresh_ranks(read_table(spark, data_dir, "follow_edges"), store)


RANK_REFRESH_JOB_SQL = f"""
WITH RECURSIVE {EDGES}, {RUNS}, {sql.ranking()}
SELECT node,
       CASE WHEN latest.rank IS NULL THEN 'inserted' WHEN ranks.rank IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       latest.rank AS old_rank, ranks.rank AS new_rank
FROM latest FULL JOIN ranks USING (node)"""


def follow_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the follow history (SCD Type 2) from the stored graph and its change log."""
    events_df = read_table(spark, data_dir, "follow_events")
    return write_follow_history(
        read_valid_edges(spark, data_dir), events_df, create_scratch_store(spark)
    )


FOLLOW_HISTORY_JOB_SQL = f"""
WITH {EDGES}, {CHANGES},
turns AS (
    FROM (SELECT src, dst, micros, event_id, live FROM changes
          UNION ALL SELECT src, dst, NULL, NULL, true FROM edges)
    QUALIFY live <> lag(live, 1, false)
        OVER (PARTITION BY src, dst ORDER BY micros NULLS FIRST, event_id))
SELECT src, dst, (count(*) FILTER (live) OVER pair)::INT AS period_no,
       make_timestamp(micros) AS valid_from, make_timestamp(lead(micros) OVER pair) AS valid_to
FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY micros NULLS FIRST, event_id)
QUALIFY live"""


def edge_list_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph as text with dense 32-bit IDs and read it back."""
    store = create_scratch_store(spark)
    export_edge_list(read_valid_edges(spark, data_dir), store)
    return read_edge_export(store)


EDGE_LIST_EXPORT_JOB_SQL = f"""
WITH {EDGES}, {sql.DEGREES},
dictionary AS (SELECT node, (row_number() OVER (ORDER BY node) - 1)::INT AS place FROM degrees)
SELECT a.place AS src_index, b.place AS dst_index, src, dst
FROM edges JOIN dictionary a ON a.node = src JOIN dictionary b ON b.node = dst"""


def rank_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import prior runs and report data quality, graph coverage and convergence for each."""
    scores_df = read_table(spark, data_dir, "prior_scores")
    return import_ranks(
        scores_df, read_valid_edges(spark, data_dir), create_scratch_store(spark)
    )


RANK_IMPORT_JOB_SQL = f"""
WITH {EDGES}, {sql.DEGREES}, {RUNS},
links AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS fanout
    FROM (FROM edges UNION ALL {sql.build_backlinks_sql("edges")})),
stepped AS (
    SELECT run_date, dst AS node, 0.15 + 0.85 * sum(rank / fanout) AS next
    FROM links JOIN runs ON node = src GROUP BY run_date, dst),
nodes AS (
    SELECT run_date, rank, abs(coalesce(next, 0) - coalesce(rank, 0)) AS change
    FROM runs FULL JOIN stepped USING (run_date, node) JOIN degrees USING (node)),
moves AS (
    SELECT run_date, count(rank) AS n_known, max(change) AS most,
           count(*) FILTER (change >= 30) AS n_moving
    FROM nodes GROUP BY run_date),
counts AS (
    SELECT run_date, count(*) AS n_rows, count(node) FILTER (fine) AS n_valid,
           count(DISTINCT node) FILTER (fine) AS n_kept
    FROM (SELECT *, isfinite(score) AND score > 0 AS fine FROM prior_scores) GROUP BY run_date)
SELECT run_date, n_rows - n_valid AS n_invalid, n_valid - n_kept AS n_repeats, n_kept,
       n_kept - coalesce(n_known, 0) AS n_unknown,
       (SELECT count(*) FROM degrees) - coalesce(n_known, 0) AS n_missing,
       coalesce(most, 0) AS max_change, coalesce(n_moving, 0) AS n_unsettled
FROM counts LEFT JOIN moves USING (run_date)"""

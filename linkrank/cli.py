"""Rank influence in follower graphs. Paths may be local or any URI that Spark can reach."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import crawl_merge, follow_merge, influencers
from linkrank.jobs.edge_export import export_edge_list
from linkrank.jobs.follow_history import write_follow_history
from linkrank.jobs.rank_import import import_ranks
from linkrank.jobs.rank_refresh import refresh_ranks
from linkrank.jobs.resumable import rank_resumably
from linkrank.operators.ranking import RankOptions
from linkrank.operators.ranks import TOP_LIST_SIZE
from linkrank.queries.catalog import all_queries
from linkrank.sources.edge_files import read_lines, stream_lines
from linkrank.sources.replay import stream_events
from linkrank.sources.store import TableStore
from linkrank.sources.tables import SCHEMAS, create_small_dataframe
from linkrank.streaming import bursts, edge_files, follow_backs, live_graph, trending

Arguments = argparse.Namespace

QUERIES = all_queries()

LINE_STREAMS = {
    "edge-ingest": edge_files.start_edge_ingest,
    "rank-refresh": edge_files.start_rank_refresh,
}
GRAPH_STREAMS = {
    "follower-counts": live_graph.start_follower_counts,
    "backlinks": live_graph.start_backlink_upkeep,
}
EVENT_STREAMS = {
    "trending": trending.start_trending_accounts,
    "follow-bursts": bursts.start_follow_bursts,
    "follow-backs": follow_backs.start_follow_backs,
}

ARGUMENTS = {
    "files": {"help": "edge-list text file, folder or glob"},
    "edges": {"help": "Parquet table with the columns src and dst"},
    "events": {"help": "Parquet table of follow events"},
    "scores": {"help": "Parquet table with the columns node, score and run_date"},
    "inbox": {"help": "folder in which text files or Parquet event files arrive"},
    "output": {"help": "folder of the job's table store"},
    "table": {"help": "name of a table in the store"},
    "tables": {"help": "folder of the Parquet input tables"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "\n".join(
            f"{name}: {query_fn.__doc__}".replace("%", "%%")
            for name, query_fn in QUERIES.items()
        ),
    },
    "job": {"choices": [*LINE_STREAMS, *GRAPH_STREAMS, *EVENT_STREAMS]},
    "--tolerance": {
        "type": float,
        "default": RankOptions.tolerance,
        "help": "stop once the largest rank change is below this (default: %(default)s)",
    },
    "--max-iter": {
        "type": int,
        "default": RankOptions.max_iter,
        "help": "stop after this many iterations at the latest (default: %(default)s)",
    },
    "--reset": {
        "type": float,
        "default": RankOptions.reset,
        "help": "rank that a node has on top of what it receives (default: %(default)s)",
    },
    "--backlinks": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "let sinks follow their followers back (default: on)",
    },
    "--top": {"type": int, "default": TOP_LIST_SIZE, "help": "length of the top list"},
    "--format": {
        "choices": ["parquet", "orc", "json", "csv", "text"],
        "default": "parquet",
        "help": "file format of the result (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--debug": {
        "action": "store_true",
        "help": "also save all ranks of every iteration",
    },
    "--stop-after": {"type": int, "help": "pause after this iteration"},
    "--start": {
        "metavar": "EDGES",
        "help": "Parquet edges that a new store starts with",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "most files that one batch takes"},
}

ITERATION_FLAGS = ("--tolerance", "--max-iter", "--reset")


def rank(spark: SparkSession, args: Arguments) -> None:
    """Find the most influential accounts in edge-list files."""
    options = {
        "k": args.top,
        "strict": args.strict,
        "debug": args.debug,
        **_get_rank_options(args),
    }
    top_accounts = influencers.find_top_influencers(
        spark, args.files, args.output, **options
    )
    top_accounts.orderBy("position").show(args.top, truncate=False)


def compare(spark: SparkSession, args: Arguments) -> None:
    """Compare the top lists of edge-list files with and without backlinks."""
    comparison = influencers.compare_rankings(
        spark,
        args.files,
        args.output,
        args.top,
        args.strict,
        args.format,
        **_get_rank_options(args),
    )
    position_cols = [name for name in comparison.columns if name.startswith("position")]
    comparison.orderBy("membership", *position_cols).show(2 * args.top)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load edge-list files into a typed edge table."""
    influencers.load_edge_list(spark, args.files, args.output, args.strict)


def resume(spark: SparkSession, args: Arguments) -> None:
    """Rank an edge table, resuming from the last saved iteration."""
    store = TableStore(spark, args.output)
    rank_resumably(
        spark.read.parquet(args.edges),
        store,
        args.stop_after,
        **_get_rank_options(args),
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rank an edge table and merge the result into the stored ranks."""
    store = TableStore(spark, args.output)
    refresh_ranks(
        spark.read.parquet(args.edges), store, args.strict, **_get_rank_options(args)
    )


def merge_files(spark: SparkSession, args: Arguments) -> None:
    """Merge crawled edge-list files into a stored edge table."""
    store = TableStore(spark, args.output)
    crawl_merge.init_crawl_table(_load_initial_edges(spark, args), store)
    crawl_merge.merge_edge_files(read_lines(spark, args.files), store, args.strict)


def merge_events(spark: SparkSession, args: Arguments) -> None:
    """Merge follows and unfollows into a stored edge table."""
    store = TableStore(spark, args.output)
    follow_merge.init_follow_table(_load_initial_edges(spark, args), store)
    follow_merge.merge_follow_changes(spark.read.parquet(args.events), store)


def history(spark: SparkSession, args: Arguments) -> None:
    """Build a table of follow periods from an edge table and subsequent events."""
    edges = spark.read.parquet(args.edges)
    events = spark.read.parquet(args.events)
    write_follow_history(edges, events, TableStore(spark, args.output))


def export(spark: SparkSession, args: Arguments) -> None:
    """Export an edge table as text with compact 32-bit ids, plus the id mapping."""
    export_edge_list(spark.read.parquet(args.edges), TableStore(spark, args.output))


def import_runs(spark: SparkSession, args: Arguments) -> None:
    """Clean external rank vectors and report how well each fits an edge table."""
    scores = spark.read.parquet(args.scores)
    edges = spark.read.parquet(args.edges)
    report = import_ranks(
        scores, edges, TableStore(spark, args.output), **_get_rank_options(args)
    )
    report.orderBy("run_date").show()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files in a folder."""
    store = TableStore(spark, args.output)
    read_stream = stream_lines if args.job in LINE_STREAMS else stream_events
    input_stream = read_stream(spark, args.inbox, args.files_per_batch)
    if args.job in GRAPH_STREAMS:
        edges = _load_initial_edges(spark, args)
        streaming_query = GRAPH_STREAMS[args.job](
            input_stream, edges, store, args.interval
        )
    else:
        streaming_query = (LINE_STREAMS | EVENT_STREAMS)[args.job](
            input_stream, store, args.interval
        )
    streaming_query.awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on the input tables and store the result under its name."""
    with TableStore(spark, args.output).commit() as commit:
        commit.replace(args.name, QUERIES[args.name](spark, args.tables)).show(
            truncate=80
        )


def show(spark: SparkSession, args: Arguments) -> None:
    """Print the current folders and the first rows of a stored table."""
    snapshot = TableStore(spark, args.output).latest()
    print(*snapshot.folders(args.table), sep="\n")
    snapshot.read(args.table).show(truncate=80)


COMMANDS: dict[Callable[[SparkSession, Arguments], None], Sequence[str]] = {
    rank: (
        "files",
        "output",
        *ITERATION_FLAGS,
        "--backlinks",
        "--top",
        "--strict",
        "--debug",
    ),
    compare: ("files", "output", *ITERATION_FLAGS, "--top", "--strict", "--format"),
    load: ("files", "output", "--strict"),
    resume: ("edges", "output", *ITERATION_FLAGS, "--backlinks", "--stop-after"),
    refresh: ("edges", "output", *ITERATION_FLAGS, "--backlinks", "--strict"),
    merge_files: ("files", "output", "--start", "--strict"),
    merge_events: ("events", "output", "--start"),
    history: ("edges", "events", "output"),
    export: ("edges", "output"),
    import_runs: ("scores", "edges", "output", "--tolerance", "--reset"),
    stream: ("job", "inbox", "output", "--start", "--interval", "--files-per-batch"),
    query: ("name", "tables", "output"),
    show: ("output", "table"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for handler, argument_names in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subcommand.set_defaults(run=handler)
        for argument in argument_names:
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other Spark settings come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName("linkrank").getOrCreate(), args)


def _get_rank_options(args: Arguments) -> dict:
    option_names = ("backlinks", "tolerance", "max_iter", "reset")
    return {name: getattr(args, name) for name in option_names if name in args}


def _load_initial_edges(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.start:
        return spark.read.parquet(args.start)
    return create_small_dataframe(spark, [], SCHEMAS["follow_edges"])

import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkrank.jobs.crawl_merge import merge_edge_files, init_crawl_table
from linkrank.jobs.follow_merge import (
    read_current_edges,
    merge_follow_changes,
    init_follow_table,
)
from linkrank.jobs.influencers import find_top_influencers, load_edge_list
from linkrank.jobs.rank_refresh import refresh_ranks, init_rank_table
from linkrank.jobs.resumable import rank_resumably
from tests import brute_force
from tests.support import (
    TOY_EDGES,
    at_minute,
    collect_by_key,
    make_event,
    make_irregular_graph,
    rows,
    stopping_before_commit,
)


@pytest.fixture
def toy_files(tmp_path):
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.txt").write_text(
        "".join(f"{src} {dst}\n" for src, dst in TOY_EDGES)
    )
    (crawl_dir / "b.tsv").write_text("follower\tfollowed\n001\t2\n")
    return crawl_dir


def test_ranking_job_writes_report_and_metrics(spark, toy_files, store, caplog):
    caplog.set_level(logging.INFO, "linkrank")
    options = {"tolerance": 0, "max_iter": 2}
    top_rows = rows(
        find_top_influencers(spark, toy_files, store.path, k=3, debug=True, **options)
    )
    vectors = brute_force.rank_vectors(TOY_EDGES, **options)

    expected_order = enumerate((4, 2, 3), start=1)
    assert top_rows == [
        (position, node, pytest.approx(vectors[2][node]))
        for position, node in expected_order
    ]
    (report,) = Path(*store.latest().folders("report")).glob("part-*")
    assert report.read_text().splitlines() == [
        f"({node}, {rank})" for _, node, rank in top_rows
    ]
    assert rows(store.read("summary")) == [(5, 8, 3)]
    assert collect_by_key(store.read("trace")) == pytest.approx(
        {1: 0.708333333, 2: 0.280972222}
    )
    assert rows(store.read("quarantine")) == [
        ("b.tsv", "follower\tfollowed", "not_integers")
    ]
    assert "5 nodes with 8 distinct edges and 3 added backlinks" in caplog.text
    assert "iteration 2: largest change 0.28097" in caplog.text
    for iteration, vector in enumerate(vectors):
        partition_dir = (
            Path(*store.latest().folders("history")) / f"iteration={iteration}"
        )
        assert collect_by_key(spark.read.parquet(str(partition_dir))) == pytest.approx(
            vector
        )

    find_top_influencers(spark, toy_files, store.path, backlinks=False)
    assert rows(store.read("summary")) == [(5, 8, 0)]
    assert "history" not in store.latest().tables


def test_strict_load_reports_invalid_line_and_preserves_previous_output(
    spark, toy_files, store
):
    load_edge_list(spark, toy_files / "a.txt", store.path, strict=True)
    with pytest.raises(
        PySparkException, match="invalid edge line 'follower\tfollowed' in b.tsv"
    ):
        load_edge_list(spark, toy_files, store.path, strict=True)
    assert rows(store.read("edges")) == TOY_EDGES


@pytest.mark.parametrize("backlinks", [True, False])
def test_resumed_ranking_recomputes_only_uncommitted_iteration(
    edges, store, caplog, backlinks
):
    pairs = make_irregular_graph(5)
    options = {"tolerance": 0, "max_iter": 4, "backlinks": backlinks}
    assert rank_resumably(edges(pairs), store, stop_after=2, **options) is None
    with stopping_before_commit():
        rank_resumably(edges(pairs), store, **options)
    assert "ranks" not in store.latest().tables

    caplog.set_level(logging.INFO, "linkrank")
    caplog.clear()
    expected = brute_force.rank_vectors(pairs, **options)[-1]
    for _ in range(2):
        assert collect_by_key(
            rank_resumably(edges(pairs), store, **options)
        ) == pytest.approx(expected)
    assert [
        record.args[1] for record in caplog.records if "largest change" in record.msg
    ] == [3, 4]


def test_converged_ranking_does_not_resume_when_max_iter_increases(edges, store):
    rank_resumably(edges(TOY_EDGES), store)
    restarted = rank_resumably(edges(TOY_EDGES), store, max_iter=30)
    assert collect_by_key(restarted) == pytest.approx(
        brute_force.rank_vectors(TOY_EDGES, max_iter=30)[-1]
    )


def test_finished_ranking_can_be_extended_but_rejects_different_graph(edges, store):
    rank_resumably(edges(TOY_EDGES), store)
    extended = rank_resumably(edges(TOY_EDGES), store, tolerance=0, max_iter=2)
    assert collect_by_key(extended) == pytest.approx(
        brute_force.rank_vectors(TOY_EDGES, tolerance=0)[2]
    )
    with pytest.raises(ValueError, match="other edges"):
        rank_resumably(edges(TOY_EDGES[1:]), store)
    with pytest.raises(ValueError, match="already past"):
        rank_resumably(edges(TOY_EDGES), store, max_iter=1)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_crawl_merge_is_order_independent_and_idempotent(edges, table, store, order):
    batches = [
        [
            ("é.txt", "1 2"),
            ("é.txt", "5 5"),
            ("é.txt", "7 8"),
            ("é.txt", "?"),
            ("é.txt", "?"),
        ],
        [("z.txt", "01 2"), ("z.txt", "5 5"), ("Z.txt", "5 +5")],
    ]
    batch_dfs = [table(batch, "file_name string, line string") for batch in batches]
    for index in order:
        init_crawl_table(edges([(1, 2), (1, 2), (3, 4), (None, 4)]), store)
        merge_edge_files(batch_dfs[index], store)
    assert rows(store.read("edges")) == [
        (1, 2, "both", "z.txt"),
        (3, 4, "stored", None),
        (5, 5, "crawled", "Z.txt"),
        (7, 8, "crawled", "é.txt"),
    ]
    assert rows(store.read("quarantine")) == [("é.txt", "?", "one_field", 2)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_older_event_never_overwrites_newer_event(edges, table, store, order):
    invalid = [
        make_event(20, 1, 3, 50, "unfollow "),
        make_event(21, 1, 3, None),
        make_event(22, 1, 3, 0, None),
    ]
    newer = [
        make_event(1, 1, 2, 20, "unfollow"),
        make_event(2, 5, 5, 20),
        make_event(9, 6, 7, 5, "unfollow"),
    ]
    older = [
        make_event(3, 1, 2, 10),
        make_event(4, 5, 5, 10, "unfollow"),
        make_event(8, 6, 7, 5),
    ]
    batches = [table(batch + 2 * invalid, "follow_events") for batch in (newer, older)]
    init_follow_table(edges([(1, 2), (1, 3)]), store)
    with stopping_before_commit():
        merge_follow_changes(batches[0], store)
    assert rows(read_current_edges(store)) == [(1, 2, None), (1, 3, None)]

    for index in order:
        merge_follow_changes(batches[index], store)
    assert rows(read_current_edges(store)) == [(1, 3, None), (5, 5, at_minute(20))]
    reasons = ["unknown_type", "null_time", "unknown_type"]
    assert rows(store.read("quarantine")) == [
        (*row, reason) for row, reason in zip(invalid, reasons)
    ]


def test_strict_refresh_fails_on_stored_edge_with_null_endpoint(
    spark, edges, store, tmp_path
):
    edges([(1, 2), (None, 2)]).write.parquet(str(tmp_path / "edges"))
    with pytest.raises(PySparkException, match="null end"):
        refresh_ranks(spark.read.parquet(str(tmp_path / "edges")), store, strict=True)


def test_refresh_records_changes_and_preserves_old_ranks_until_commit(
    edges, table, store
):
    old_ranks = {1: 9.0, 7: 3.0}
    edges_df = edges([(1, 2), (2, 1), (3, None)])
    init_rank_table(table(old_ranks.items(), "node long, rank double"), store)
    with pytest.raises(PySparkException, match="null end"):
        refresh_ranks(edges_df, store, strict=True)
    with stopping_before_commit():
        refresh_ranks(edges_df, store)
    assert collect_by_key(store.read("ranks")) == old_ranks

    expected = {
        1: ("updated", 9.0, 1.0),
        2: ("inserted", None, 1.0),
        7: ("deleted", 3.0, None),
    }
    assert (
        collect_by_key(refresh_ranks(edges_df, store))
        == collect_by_key(store.read("changes"))
        == expected
    )
    assert collect_by_key(store.read("ranks")) == {1: 1.0, 2: 1.0}
    assert rows(store.read("quarantine")) == [(3, None)]

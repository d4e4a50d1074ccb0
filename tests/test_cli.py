from pathlib import Path

import pytest

from linkrank.cli import main
from linkrank.jobs.follow_merge import read_current_edges
from linkrank.streaming.live_graph import follower_counts
from tests import brute_force
from tests.support import TOY_EDGES, at_minute, collect_by_key, make_event, rows


@pytest.fixture(scope="module")
def inputs(tmp_path_factory, edges, table):
    input_dir = tmp_path_factory.mktemp("inputs")
    (input_dir / "files").mkdir()
    (input_dir / "files" / "toy.txt").write_text(
        "".join(f"{src} {dst}\n" for src, dst in TOY_EDGES)
    )
    edges(TOY_EDGES).write.parquet(str(input_dir / "edges"))
    table([make_event(1, 4, 1, 0)], "follow_events").write.parquet(
        str(input_dir / "events")
    )
    return input_dir


@pytest.fixture
def run(inputs, store):
    paths = {name: str(inputs / name) for name in ("files", "edges", "events")}
    paths["store"] = store.path
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_rank_applies_options_and_prints_top_nodes(run, store, capsys):
    run(
        "rank {files} {store} --no-backlinks --tolerance 0 --max-iter 2 --top 1 --debug --strict"
    )
    assert rows(store.read("top")) == [(1, 4, pytest.approx(0.985833333))]
    assert "0.98583333" in capsys.readouterr().out
    run("show {store} history")
    assert f"{store.path}/history/" in capsys.readouterr().out


def test_load_and_compare(run, store):
    run("load {files} {store}")
    run("compare {files} {store} --top 1")
    assert rows(store.read("edges")) == TOY_EDGES
    assert rows(store.read("comparison")) == [(4, "common", 1, 1)]


def test_compare_can_write_text(run, store):
    run("compare {files} {store} --top 2 --format text")
    files = Path(*store.latest().folders("comparison")).glob("*/part-*")
    assert {file.parent.name: file.read_text() for file in files} == {
        "membership=common": "4\n1\n"
    }


@pytest.mark.parametrize("command", ["resume", "refresh"])
def test_resume_and_refresh_write_ranks_to_new_store(run, store, command):
    run(command + " {edges} {store} --reset 0.5")
    expected = brute_force.rank_vectors(TOY_EDGES, reset=0.5)[-1]
    assert collect_by_key(store.read("ranks")) == pytest.approx(expected)


def test_merge_files_into_empty_table(run, store):
    run("merge-files {files} {store}")
    assert rows(store.read("edges")) == [
        (*pair, "crawled", "toy.txt") for pair in TOY_EDGES
    ]


def test_merge_events_into_initial_edges(run, store):
    run("merge-events {events} {store} --start {edges}")
    assert set(rows(read_current_edges(store))) == {
        (*pair, None) for pair in TOY_EDGES
    } | {(4, 1, at_minute(0))}


def test_stream_processes_available_input_and_terminates(run, store):
    run("stream follower-counts {events} {store} --start {edges}")
    assert collect_by_key(follower_counts(store))[1] == (3, 2, 1)


def test_queries_are_listed_in_help_and_run_by_name(run, store, data_root, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "sink_nodes: The dead ends" in capsys.readouterr().out
    main(["query", "top_ranked", str(data_root / "sf0.001"), store.path])
    assert store.read("top_ranked").count() == 10


def test_history_export_and_import(run, store, data_root):
    run("history {edges} {events} {store}")
    run("export {edges} {store}")
    run(
        f"import-runs {data_root}/sf0.001/prior_scores.parquet {{edges}} {{store}} --tolerance 1"
    )
    assert [
        store.read(name).count() for name in ("history", "edge_list", "report")
    ] == [9, 8, 3]

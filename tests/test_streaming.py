import random
from pathlib import Path

import pytest

from linkrank.sources.edge_files import stream_lines
from linkrank.sources.replay import stream_events
from linkrank.sources.store import Snapshot
from linkrank.streaming import bursts, edge_files, follow_backs, live_graph, trending
from tests import brute_force
from tests.support import (
    at_minute,
    collect_by_key,
    make_event,
    rows,
    stopping_before_commit,
)

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_MICROSECOND = 1 / 60_000_000


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def deliver(spark, table, inbox):
    """Return a function that appends events to the input directory and returns a stream over it."""

    def append_events(*events):
        table(events, "follow_events").coalesce(1).write.mode("append").parquet(
            str(inbox)
        )
        return stream_events(spark, inbox)

    return append_events


def test_ingest_is_exactly_once_across_restarts(spark, inbox, store):
    def run_ingest():
        lines_df = stream_lines(spark, inbox, files_per_batch=1)
        edge_files.start_edge_ingest(lines_df, store).awaitTermination()

    (inbox / "a.txt").write_text("7 8\n7 8\nbad\n")
    (inbox / "b.txt").write_text("007 8\n1 1\n")
    run_ingest()
    (inbox / "c.txt").write_text("1 1\n2 3\nworse\n")
    with stopping_before_commit():
        run_ingest()
    assert rows(store.read("edges")) == [(1, 1), (7, 8)]

    run_ingest()
    # Simulate a failure after the store commits but before Spark records the batch in its commit log.
    for commit_file in Path(store.path, "_stream", "commits").glob("*2*"):
        commit_file.unlink()
    run_ingest()
    assert store.latest().notes == {"batch": 2}
    assert rows(store.read("edges")) == [(1, 1), (2, 3), (7, 8)]
    expected = [("a.txt", "bad", "one_field"), ("c.txt", "worse", "one_field")]
    assert rows(store.read("quarantine")) == expected


def test_published_ranks_update_after_each_micro_batch(spark, inbox, store):
    query = edge_files.start_rank_refresh(
        stream_lines(spark, inbox), store, "100 milliseconds"
    )
    seen_pairs = []
    try:
        for file_index, pairs in enumerate([[(1, 2), (3, 2)], [(2, 4)], [(1, 2)]]):
            seen_pairs += pairs
            staging_file = inbox / "_draft"
            staging_file.write_text("".join(f"{src} {dst}\n" for src, dst in pairs))
            staging_file.rename(inbox / f"{file_index}.txt")
            query.processAllAvailable()
            assert collect_by_key(store.read("ranks")) == pytest.approx(
                brute_force.rank_vectors(seen_pairs)[-1]
            )
    finally:
        query.stop()


@pytest.mark.parametrize("seed, max_broadcast_rows", [(1, 100), (2, 0)])
def test_backlinks_and_follower_counts_match_brute_force_after_each_batch(
    edges, deliver, store, monkeypatch, seed, max_broadcast_rows
):
    monkeypatch.setattr(live_graph, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(seed)
    candidate_edges = [
        (src, (src + step) % 12) for src in range(12) for step in (src % 3, 5)
    ]
    initial_edges = set(rng.sample(candidate_edges, 9))
    events = [
        make_event(
            n,
            *rng.choice(candidate_edges),
            rng.randrange(6),
            rng.choice(["follow", "unfollow"]),
        )
        for n in range(54)
    ]
    rng.shuffle(events)
    for end in (18, 36, 54):
        stream_df = deliver(
            *events[end - 18 : end], *events[:3], make_event(99, 1, None, 0)
        )
        live_graph.start_backlink_upkeep(
            stream_df, edges(initial_edges), store
        ).awaitTermination()

        current_edges = set(initial_edges)
        for _, src, dst, event_type, _, _ in sorted(
            events[:end], key=lambda row: (row[4], row[0])
        ):
            (current_edges.add if event_type == "follow" else current_edges.discard)(
                (src, dst)
            )
        backlinks = brute_force.with_backlinks(current_edges) - current_edges
        assert rows(live_graph.read_current_backlinks(store)) == sorted(backlinks)

        followees = brute_force.build_adjacency(current_edges)
        followers, initial_followers = (
            brute_force.build_adjacency(brute_force.reverse_edges(g))
            for g in (current_edges, initial_edges)
        )
        assert collect_by_key(live_graph.follower_counts(store)) == {
            node: (
                len(followers[node]),
                len(followees[node]),
                len(followers[node]) - len(initial_followers[node]),
            )
            for node in brute_force.get_nodes(
                initial_edges | {row[1:3] for row in events[:end]}
            )
        }
    assert [row[0] for row in rows(store.read("quarantine"))] == [99]


def test_trending_counts_distinct_followers_and_routes_late_events_to_late_table(
    deliver, store
):
    late_event = make_event(
        5, 4, 9, 0, logged=MINUTES_PER_DAY + MINUTES_PER_MICROSECOND
    )
    batches = [
        [
            make_event(1, 1, 9, 0),
            make_event(2, 1, 8, 360),
            make_event(3, 7, 7, 400 * MINUTES_PER_DAY, logged=0),
            late_event,
        ],
        [
            make_event(4, 1, 9, 5),
            make_event(6, 2, 9, 360 - MINUTES_PER_MICROSECOND, logged=MINUTES_PER_DAY),
            late_event,
        ],
        [make_event(7, 3, 8, 0, "unfollow")],
    ]
    for batch in batches:
        trending.start_trending_accounts(deliver(*batch), store).awaitTermination()
    expected = [(at_minute(start), 1, 9, 2) for start in (-1080, -720, -360, 0)]
    expected += [(at_minute(start), 2, 8, 1) for start in (-720, -360, 0)] + [
        (at_minute(360), 1, 8, 1)
    ]
    expected += [
        (at_minute(400 * MINUTES_PER_DAY - 360 * offset), 1, 7, 1)
        for offset in range(4)
    ]
    assert rows(store.read("trending")) == sorted(expected)
    assert rows(store.read("late")) == [late_event]


def test_late_follows_merge_and_extend_sessions(deliver, store):
    def process_batch(*batch):
        bursts.start_follow_bursts(
            deliver(*batch), store, min_follows=3
        ).awaitTermination()
        return rows(store.read("bursts"))

    burst_events = [
        make_event(n, 1, n % 2, minute)
        for n, minute in enumerate([5, 15, 25, 45, 45, 46])
    ]
    sparse_events = [
        make_event(10, 2, 3, 0),
        make_event(11, 2, 4, 1),
        make_event(12, 2, 5, 11 + MINUTES_PER_MICROSECOND),
    ]
    assert process_batch(*burst_events, *sparse_events) == [
        (1, at_minute(5), at_minute(25), 3, 2),
        (1, at_minute(45), at_minute(46), 3, 2),
    ]
    assert process_batch(make_event(20, 1, 7, 35), *burst_events, *sparse_events) == [
        (1, at_minute(5), at_minute(46), 7, 3)
    ]
    assert process_batch(make_event(21, 1, 7, 2), make_event(22, 2, 5, 6)) == [
        (1, at_minute(2), at_minute(46), 8, 3),
        (2, at_minute(0), at_minute(11 + MINUTES_PER_MICROSECOND), 4, 3),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_follow_backs_are_matched_once_regardless_of_arrival_order(
    deliver, store, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "linkrank.streaming.follow_log.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    follow_back_events = [
        make_event(2, 2, 1, MINUTES_PER_DAY + 1),
        make_event(3, 2, 1, MINUTES_PER_DAY + 1 + MINUTES_PER_MICROSECOND),
        make_event(4, 2, 1, 2),
    ]
    simultaneous_events = [
        make_event(6, 3, 4, 0),
        make_event(5, 4, 3, 0),
        make_event(7, 8, 8, 0),
        make_event(8, 8, 8, 1),
    ]
    for batch in (
        follow_back_events + simultaneous_events,
        [make_event(1, 1, 2, 1), *follow_back_events],
        simultaneous_events,
    ):
        follow_backs.start_follow_backs(deliver(*batch), store).awaitTermination()
    assert rows(store.read("follow_backs")) == [
        (1, 2, 1, 2, 86_400_000_000),
        (1, 4, 1, 2, 60_000_000),
        (5, 6, 4, 3, 0),
    ]


def test_multi_day_burst_is_counted_as_one_session(deliver, store):
    burst_events = [make_event(n, 1, n % 50, 10 * n) for n in range(1, 6 * 144)]
    for batch in (burst_events, [make_event(0, 1, 77, 0)]):
        bursts.start_follow_bursts(deliver(*batch), store).awaitTermination()
    assert rows(store.read("bursts")) == [
        (1, at_minute(0), at_minute(6 * MINUTES_PER_DAY - 10), 6 * 144, 51)
    ]


@pytest.mark.parametrize(
    "start",
    [
        bursts.start_follow_bursts,
        follow_backs.start_follow_backs,
        trending.start_trending_accounts,
    ],
)
def test_late_event_does_not_scan_intermediate_day_partitions(
    deliver, store, monkeypatch, start
):
    noon = MINUTES_PER_DAY // 2
    history = [make_event(day, 1, 2, day * MINUTES_PER_DAY + noon) for day in range(11)]
    start(deliver(*history), store).awaitTermination()

    scanned_days = set()
    original_read_partitions = Snapshot.read_partitions

    def spy_read_partitions(*args):
        df = original_read_partitions(*args)
        scanned_days.update(
            int(Path(file).parent.name.removeprefix("day=")) for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Snapshot, "read_partitions", spy_read_partitions)
    batch = [
        make_event(20, 1, 2, 10 * MINUTES_PER_DAY + noon + 1),
        make_event(21, 1, 2, noon + 1),
    ]
    start(deliver(*batch), store).awaitTermination()
    assert {0, 10} <= {day - min(scanned_days) for day in scanned_days} <= {0, 1, 9, 10}

"""Tests for the follow history, edge export and rank import jobs."""

from datetime import date
from pathlib import Path

import pytest

from linkrank.jobs import edge_export, follow_history
from linkrank.jobs.rank_import import import_ranks
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    at_minute,
    collect_by_key,
    make_event,
    rows,
)


@pytest.mark.parametrize("max_window_rows", [2, 100])
def test_validity_periods_open_and_close_in_event_order(
    edges, table, store, monkeypatch, max_window_rows
):
    monkeypatch.setattr(follow_history, "MAX_WINDOW_ROWS", max_window_rows)
    events = [
        make_event(1, 1, 2, 5),
        make_event(2, 1, 2, 10, "unfollow"),
        make_event(3, 1, 2, 10),
    ]
    events += [
        make_event(4, 7, 7, 0, "unfollow"),
        make_event(5, 7, 7, 10),
        make_event(6, 7, 7, 10, "unfollow"),
    ]
    events += [make_event(7, 3, 4, 20, "unfollow"), make_event(8, 3, 4, 1, "mute")]
    initial_edges_df = edges([(1, 2), (1, 2), (3, 4), (5, None)])
    events_df = table(2 * events, "follow_events")
    assert rows(
        follow_history.write_follow_history(initial_edges_df, events_df, store)
    ) == [
        (1, 2, 1, None, at_minute(10)),
        (1, 2, 2, at_minute(10), None),
        (3, 4, 1, None, at_minute(20)),
        (7, 7, 1, at_minute(10), at_minute(10)),
    ]
    assert rows(follow_history.edges_as_of(store, at_minute(10))) == [(1, 2), (3, 4)]
    assert rows(follow_history.edges_as_of(store, at_minute(20))) == [(1, 2)]
    assert list(collect_by_key(store.read("quarantine"))) == [8]


def test_export_preserves_id_order_and_fails_on_index_overflow(
    edges, store, monkeypatch
):
    pairs = [(LONG_MAX, LONG_MIN), (5, 5), (5, 5), (None, 9)]
    edge_export.export_edge_list(edges(pairs), store)
    monkeypatch.setattr(edge_export, "MAX_INDEX", 2)
    with pytest.raises(OverflowError, match="4 nodes"):
        edge_export.export_edge_list(edges([*pairs, (5, 6)]), store)

    files = Path(*store.latest().folders("edge_list")).glob("part-*")
    assert sorted("".join(map(Path.read_text, files)).splitlines()) == ["1 1", "2 0"]
    assert rows(edge_export.read_edge_export(store)) == [
        (1, 1, 5, 5),
        (2, 0, LONG_MAX, LONG_MIN),
    ]


def test_import_loads_or_quarantines_every_row(edges, table, store):
    run_date = date(2024, 2, 12)
    invalid_run_date = date(2024, 2, 19)
    scores = [
        (1, 40.0, run_date),
        (1, 40.0, run_date),
        (1, 2.0, run_date),
        (9, 500.0, run_date),
        (None, 1.0, run_date),
    ]
    scores = table([*scores, (2, 0.0, invalid_run_date)], "prior_scores")
    assert collect_by_key(import_ranks(scores, edges([(1, 2), (3, 2)]), store)) == {
        run_date: (1, 2, 2, 1, 2, 40.0, 2),
        invalid_run_date: (1, 0, 0, 0, 3, 0.0, 0),
    }
    assert rows(store.read("runs")) == [(run_date, 1, 40.0), (run_date, 9, 500.0)]
    assert rows(store.read("quarantine")) == [
        (run_date, None, 1.0, "invalid"),
        (run_date, 1, 2.0, "repeat"),
        (run_date, 1, 40.0, "repeat"),
        (invalid_run_date, 2, 0.0, "invalid"),
    ]

from datetime import date

import pytest

import linkrank
from linkrank.analytics import diagnostics, runs
from linkrank.operators.ranks import COMPUTED_DIGITS, compare_top_lists
from linkrank.operators.scores import deduplicate_scores, get_latest_runs
from tests.support import TOY_EDGES, collect_by_key, rows

RUN_SCHEMA = "run_date date, node long, rank double"
FIRST, SECOND, THIRD, FOURTH = (date(2024, 2, day) for day in (5, 12, 19, 26))


@pytest.fixture
def vector(table):
    return lambda ranks: table(ranks.items(), "node long, rank double")


def test_initial_ranks_include_only_nodes_with_outgoing_edges(edges):
    assert collect_by_key(linkrank.initial_ranks(edges(TOY_EDGES))) == {
        1: 1.0,
        2: 1.0,
        3: 1.0,
        5: 1.0,
    }


@pytest.mark.parametrize("prepare", [lambda df: df, linkrank.transition_weights])
def test_rank_step_sums_equal_contributions_and_drops_nodes_with_none(
    edges, vector, prepare
):
    edges_df = prepare(edges([(1, 3), (1, 4), (2, 3), (5, 1)]))
    ranks_df = vector({1: 2.0, 2: 1.0, 9: 7.0})
    assert rows(linkrank.rank_contributions(edges_df, ranks_df)) == [
        (1, 3, 1),
        (1, 4, 1),
        (2, 3, 1),
    ]
    assert collect_by_key(linkrank.rank_step(edges_df, ranks_df)) == pytest.approx(
        {3: 1.85, 4: 1.0}
    )


def test_rank_changes_treat_missing_rank_as_zero(vector):
    new_df = vector({1: 2.0, 2: 1.0, 3: 4.0})
    old_df = vector({1: 2.5, 2: 1.0, 4: 3.0})
    expected = {1: 0.5, 2: 0.0, 3: 4.0, 4: 3.0}
    assert collect_by_key(linkrank.rank_changes(new_df, old_df)) == expected
    assert collect_by_key(linkrank.rank_changes(old_df, new_df)) == expected


def test_top_ranked_breaks_ties_by_node_and_returns_at_most_k_rows(vector):
    ranks_df = vector({5: 1.0, 3: 1.0, 9: 2.0})
    assert rows(linkrank.top_ranked(ranks_df)) == [
        (1, 9, 2.0),
        (2, 3, 1.0),
        (3, 5, 1.0),
    ]
    assert rows(linkrank.top_ranked(ranks_df, 2)) == [(1, 9, 2.0), (2, 3, 1.0)]


@pytest.mark.parametrize("scale", [1, 2**40])
def test_rounding_preserves_ties_despite_floating_point_error(vector, scale):
    ranks_df = vector({1: 0.3 * scale, 2: (0.1 + 0.2) * scale, 0: 0.29999999 * scale})
    assert linkrank.top_ranked(ranks_df, 1).first().node == 2
    assert linkrank.top_ranked(ranks_df, 1, digits=COMPUTED_DIGITS).first().node == 1


def test_top_lists_join_on_node_and_preserve_positions(vector):
    left_df = linkrank.top_ranked(vector({1: 3.0, 2: 2.0, 3: 1.0}))
    right_df = linkrank.top_ranked(vector({3: 9.0, 4: 8.0, 1: 7.0}))
    assert rows(linkrank.common_nodes(left_df, right_df)) == [(1, 1), (3, 3)]
    assert rows(linkrank.exclusive_nodes(left_df, right_df)) == [(2, 2)]
    assert collect_by_key(compare_top_lists(left_df, right_df)) == {
        1: ("common", 1, 3),
        2: ("only_with", 2, None),
        3: ("common", 3, 1),
        4: ("only_without", None, 2),
    }


def test_ignores_invalid_scores_and_runs_without_valid_scores(table):
    invalid_scores = [None, float("nan"), float("inf"), float("-inf"), 0.0, -1.0]
    scores = [(1, 1.0, FIRST), (1, 2.0, FIRST), (None, 5.0, SECOND)]
    scores += [
        (1, score, run_date) for score in invalid_scores for run_date in (FIRST, SECOND)
    ]
    scores = table(scores, "prior_scores")
    assert rows(deduplicate_scores(scores)) == [(FIRST, 1, 2.0)]
    assert [rows(run_df) for run_df in get_latest_runs(scores, 2)] == [[(1, 2.0)], []]


def test_contributor_share_accounts_for_followers_outside_top_k(edges, vector):
    edges_df = edges([(1, 9), (2, 9), (3, 9)])
    ranks_df = vector({1: 1.0, 2: 2.0, 3: 1.0})
    result_df = diagnostics.top_contributors(edges_df, ranks_df, k=2)
    assert rows(result_df) == [(9, 1, 2, 2.0, 0.5), (9, 2, 1, 1.0, 0.25)]


def test_leaderboard_reports_position_changes_and_new_nodes(vector):
    leaderboard_df = runs.rank_leaderboard(
        vector({1: 1.0, 2: 1.0, 3: 5.0}), vector({1: 9, 3: 1, 4: 2})
    )
    assert collect_by_key(leaderboard_df) == {
        3: (5.0, 1, 3, 2),
        1: (1.0, 2, 1, -1),
        2: (1.0, 3, None, None),
    }


def test_rank_concentration_for_uniform_and_skewed_runs(table):
    scores = [(FIRST, node, 2.0) for node in range(101)] + [
        (SECOND, 1, 1.0),
        (SECOND, 2, 3.0),
    ]
    actual = collect_by_key(runs.rank_concentration(table(scores, RUN_SCHEMA)))
    assert actual[FIRST] == pytest.approx((101, 202.0, 10 / 101, 2 / 101, 0.0))
    assert actual[SECOND] == pytest.approx((2, 4.0, 1.0, 0.75, 0.25))


def test_ranking_agreement_handles_ties_constant_ranks_and_disjoint_runs(table):
    ranks_by_date = {
        FIRST: {1: 4.0, 2: 3.0, 3: 2.0, 4: 1.0},
        SECOND: {1: 5.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 9.0},
        THIRD: {1: 2.0, 2: 2.0},
        FOURTH: {7: 1.0},
    }
    scores = [
        (run_date, *entry)
        for run_date, ranks in ranks_by_date.items()
        for entry in ranks.items()
    ]
    assert collect_by_key(
        runs.ranking_agreement(table(scores, RUN_SCHEMA), depths=(2, 10))
    ) == {
        SECOND: (FIRST, 4, 1, 4, pytest.approx(0.6**0.5)),
        THIRD: (SECOND, 2, 1, 2, None),
        FOURTH: (THIRD, 0, 0, 0, None),
    }

import random

import numpy as np
import pytest
from linkrank.learning.spam import score_spam_accounts
from linkrank.sources.tables import read_table
from tests.support import (
    LONG_MIN,
    TOY_EDGES,
    at_minute,
    collect_by_key,
    rows,
)

MINUTES_PER_WEEK = 7 * 24 * 60


@pytest.fixture(scope="module")
def circles():
    """Return edges for six 25-account communities, a shared hub and a few disconnected accounts.

    An account's community is ``id // 100``.
    """
    rng = random.Random(30)
    members = [100 * community + n for community in range(1, 7) for n in range(25)]
    pairs = {
        (src, dst)
        for src in members
        for dst in members
        if rng.random() < (0.25 if src // 100 == dst // 100 else 0.003)
    }
    return sorted(
        pairs
        | {(follower, 0) for follower in members[::2]}
        | {(-5, -5), (LONG_MIN, -7)}
    )


def test_holdout_account_labels_do_not_leak_into_scores(edges, table, circles):
    def compute_scores(flip_labels):
        train = [
            (n, n, n < 200, at_minute(0)) for n in (*range(100, 112), *range(200, 212))
        ]
        pre_cutoff = [(1000 + n, n, flip_labels, at_minute(0)) for n in range(112, 120)]
        test = [
            (n, n, flip_labels ^ (n % 2 == 0), at_minute(60)) for n in range(112, 120)
        ]
        reviews = table(
            [*train, *pre_cutoff, *test, (1, None, True, at_minute(0))],
            "account_reviews",
        )
        return collect_by_key(
            score_spam_accounts(edges(circles), reviews, at_minute(60)).scores.drop(
                "split"
            )
        )

    assert compute_scores(True) == pytest.approx(compute_scores(False))


def test_single_class_labels_produce_constant_scores(edges, table):
    reviews = table([(1, 1, True, at_minute(0))], "account_reviews")
    result = score_spam_accounts(edges(TOY_EDGES), reviews, at_minute(60))
    assert {score for _, _, score in rows(result.scores)} == {
        2 / 3
    } and result.test_auc is None

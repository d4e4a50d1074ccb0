"""Score accounts for link spam using graph features."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.analytics.profiles import node_profiles
from linkrank.functions.numbers import null_to_zero
from linkrank.learning.linear import fit_log_odds
from linkrank.operators.edges import neighbour_relations
from linkrank.operators.graph import Graph
from linkrank.operators.verdicts import get_latest_verdicts
from linkrank.plans.checkpoints import Saved, materialize

log = logging.getLogger(__name__)

# Per-account features, as SQL expressions over the account's own degree counts.
FEATURE_EXPRESSIONS = {
    "followers": "log1p(in_degree)",
    "following": "log1p(out_degree)",
    "mutuals": "log1p(n_mutual)",
    "followed_back": "n_mutual / greatest(out_degree, 1)",
    "follows_back": "n_mutual / greatest(in_degree, 1)",
    "unfollowed": "double(in_degree = 0)",
    "sink": "double(out_degree = 0)",
}


@dataclass(frozen=True)
class SpamScores:
    """``scores(node, split, spam_score)`` and the ROC AUC on the test split.

    The AUC is None unless the test split contains both classes.
    """

    scores: DataFrame
    test_auc: float | None


def score_spam_accounts(
    edges: DataFrame,
    reviews: DataFrame,
    train_before: datetime,
    regularization: float = 0.01,
) -> SpamScores:
    """Fit a logistic regression on reviews before the cutoff and score every account from 0 to 1.

    The time of an account's latest verdict assigns it to the ``train`` or ``test`` split. The model
    uses the account's own features, the mean features of its followers and followees, and the
    training labels among both. To avoid label leakage, the features never include an account's
    own label or any test label.
    """
    split = (
        F.when(F.col("is_spam").isNull(), "unlabelled")
        .when(F.col("reviewed_at") < train_before, "train")
        .otherwise("test")
    )
    with Graph(edges) as graph:
        feature_columns = [
            F.expr(expression).alias(name)
            for name, expression in FEATURE_EXPRESSIONS.items()
        ]
        labelled_profiles = node_profiles(graph.edges).join(
            get_latest_verdicts(reviews), "node", "left"
        )
        accounts = graph.save(
            labelled_profiles.select(
                "node", split.alias("split"), "is_spam", *feature_columns
            )
        )
        class_counts = {
            f"{split_name}_{class_name}": F.count_if(
                (F.col("split") == split_name) & (F.col("is_spam") == is_spam)
            )
            for split_name in ("train", "test")
            for class_name, is_spam in (("spam", True), ("genuine", False))
        }
        features_df = accounts.rows.join(
            _build_neighbour_features(graph, accounts.rows), "node"
        )
        feature_table = materialize(features_df, **class_counts).replacing(accounts)

    scored = feature_table.rows.withColumn(
        "spam_score", _fit_spam_model(feature_table, regularization)
    )
    auc = None
    if feature_table.metrics["test_spam"] and feature_table.metrics["test_genuine"]:
        test_df = scored.filter("split = 'test'").selectExpr(
            "spam_score", "double(is_spam) AS label"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="spam_score").evaluate(
            test_df
        )
    log.info("area under the ROC curve on the test accounts: %s", auc)
    return SpamScores(scored.select("node", "split", "spam_score"), auc)


def _build_neighbour_features(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Aggregate features and training labels over each account's followees and followers."""
    train_label = F.when(F.col("split") == "train", F.col("is_spam")).alias(
        "known_spam"
    )
    neighbours = graph.attach(
        neighbour_relations(graph.edges),
        accounts.select("node", train_label, *FEATURE_EXPRESSIONS),
        "other",
    )
    features = {}
    for direction in ("follows", "followed_by"):
        is_neighbour = F.col(direction) & (F.col("node") != F.col("other"))
        features[f"{direction}_spam"] = F.log1p(
            F.count_if(is_neighbour & F.col("known_spam"))
        )
        features[f"{direction}_genuine"] = F.log1p(
            F.count_if(is_neighbour & ~F.col("known_spam"))
        )
        for feature in FEATURE_EXPRESSIONS:
            features[f"{direction}_{feature}"] = null_to_zero(
                F.avg(F.when(is_neighbour, F.col(feature)))
            )
    return neighbours.groupBy("node").agg(
        *(column.alias(name) for name, column in features.items())
    )


def _fit_spam_model(feature_table: Saved, regularization: float) -> Column:
    """Fit the model and return the spam probability, a constant if training lacks either class."""
    n_spam = feature_table.metrics["train_spam"]
    n_genuine = feature_table.metrics["train_genuine"]
    if not (n_spam and n_genuine):
        return F.lit((n_spam + 1) / (n_spam + n_genuine + 2))
    features = {
        name: F.col(name)
        for name in feature_table.rows.drop("node", "split", "is_spam").columns
    }
    train_df = feature_table.rows.filter("split = 'train'")
    model = fit_log_odds(train_df, features, F.col("is_spam"), regularization)
    return 1 / (1 + F.exp(-model.apply(features)))

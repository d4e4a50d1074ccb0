"""Spam verdicts from moderator reviews of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``(node, is_spam, reviewed_at)`` from each account's latest review with a verdict."""
    valid_reviews = reviews.filter(
        F.col("node").isNotNull() & F.col("is_spam").isNotNull()
    )
    latest_review = F.max(F.struct("reviewed_at", "review_id", "is_spam")).alias("last")
    return (
        valid_reviews.groupBy("node")
        .agg(latest_review)
        .select("node", "last.is_spam", "last.reviewed_at")
    )

"""Toxicity classifier using logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each coordinate has its own learning rate, derived from its sum of squared gradients ``n``, and its
weight is exactly 0 while its adjusted gradient sum ``z`` stays within the L1 penalty. Each task
trains online on a random partition of the examples and emits only its sparse non-zero weights.
These are averaged (Zinkevich et al., 2010) and broadcast, so scoring is a map-only operation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import null_to_zero
from linkrank.llm.columns import valid_utf8_text
from linkrank.llm.ngram_features import N_FEATURES, ngram_features
from linkrank.llm.workers import flatten_bytes, iter_row_slices, iter_text_slices
from linkrank.plans.checkpoints import checkpoint_lookup_table, materialize
from linkrank.plans.packing import ship_library

# Each task keeps its examples' features in memory, at about four times the size of the text.
EXAMPLES_PER_TASK = 6_000
TEXT_BYTES_PER_TASK = 16_000_000

# The prior is negative so that a model trained on no examples filters nothing out.
PRIOR_LOG_ODDS = -2.0


@dataclass(frozen=True)
class FtrlOptions:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``.

    ``max_examples`` caps the number of labelled documents used, sampled by a hash of the id.
    """

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 8
    max_examples: int = 36_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the optimizer state ``(z, n)``."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the features with non-zero weights, at most ``N_FEATURES``."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that ``text`` is toxic."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(N_FEATURES, np.float32)
            dense_weights.put(*broadcast_model.value)
            for texts in batches:
                margins = np.zeros(len(texts))
                for row_slice in iter_row_slices(flatten_bytes(texts)[1]):
                    feature_rows = ngram_features(texts[row_slice])
                    terms = (
                        dense_weights.take(feature_rows.features) * feature_rows.values
                    )
                    margins[row_slice] = np.add.reduceat(
                        terms, feature_rows.bounds[:-1], dtype=np.float64
                    )
                yield pa.array(_margin_to_probability(margins))

        return score(valid_utf8_text())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, options: FtrlOptions = FtrlOptions()
) -> ToxicityModel:
    """Fit the model to ``labels(doc_id, toxic)``, using only the text for features.

    Labels with a null id or value, or with no matching document, are ignored. Multiple labels for
    one id are averaged, and duplicate rows count once. With no examples, every score is about 0.12.
    """
    spark = docs.sparkSession
    ship_library(spark)
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    targets = labels_by_doc.agg(F.avg(F.col("toxic").cast("double")).alias("target"))
    sampled_targets = checkpoint_lookup_table(
        targets.orderBy(F.xxhash64("doc_id")).limit(options.max_examples)
    )
    examples = docs.select("doc_id", valid_utf8_text()).join(sampled_targets, "doc_id")
    n_bytes = null_to_zero(F.sum(F.octet_length("text")))
    required_tasks = F.greatest(
        F.count("*") / EXAMPLES_PER_TASK, n_bytes / TEXT_BYTES_PER_TASK
    )
    checkpoint = materialize(examples.distinct(), load=required_tasks)

    n_tasks = max(math.ceil(checkpoint.metrics["load"]), 1)
    example_hash = F.xxhash64("doc_id", "text")
    partitioned = checkpoint.rows.repartitionById(
        n_tasks, F.pmod(example_hash, n_tasks).cast("int")
    )
    train = partial(_train_partition, options=options)
    partition_weights = partitioned.sortWithinPartitions(example_hash).mapInArrow(
        train, "feature long, weight float"
    )
    averaged_weights = (
        partition_weights.groupBy("feature")
        .agg((F.sum("weight") / n_tasks).cast("float"))
        .toArrow()
    )
    checkpoint.discard()
    return ToxicityModel(*(column.to_numpy() for column in averaged_weights.columns))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, scoring the probability that its full text is toxic.

    A null or empty text is scored on the bias alone. Null ids and duplicate rows pass through,
    other columns are dropped, and empty input gives an empty result.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose score is below the threshold, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _train_partition(
    batches: Iterator[pa.RecordBatch], options: FtrlOptions
) -> Iterator[pa.RecordBatch]:
    """Train online on one partition for all epochs and yield the non-zero weights."""
    examples = []
    for batch in iter_text_slices(batches):
        bounds, features, values = ngram_features(batch["text"])
        downcast_columns = features.astype(np.int32), values.astype(np.float16)
        split_columns = (np.split(column, bounds[1:-1]) for column in downcast_columns)
        examples += zip(*split_columns, batch["target"].to_pylist())

    state = np.zeros((N_FEATURES, 2), np.float32)
    rng = np.random.default_rng(0)
    for _ in range(options.epochs):
        rng.shuffle(examples)
        for indices, values, target in examples:
            x, (z, n) = values.astype(np.float32), state.take(indices, axis=0).T
            weights = options.weights(z, n)
            gradient = (_margin_to_probability(weights @ x) - target) * x
            updated_n = n + gradient * gradient
            sigma = (np.sqrt(updated_n) - np.sqrt(n)) / options.alpha
            state[indices, 0], state[indices, 1] = (
                z + gradient - sigma * weights,
                updated_n,
            )

    features = np.flatnonzero(np.abs(state[:, 0]) > options.l1)
    yield pa.record_batch(
        {"feature": features, "weight": options.weights(*state[features].T)}
    )


def _margin_to_probability(margin):
    return (1 + np.tanh((margin + PRIOR_LOG_ODDS) / 2)) / 2

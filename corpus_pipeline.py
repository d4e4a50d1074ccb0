"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the columns
of ``docs``, regardless of their names. Every stage processes texts of any length without
truncation, accepts nulls in any column and empty input, and treats duplicate rows identically
unless its purpose is to remove them.
"""

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.decontamination import drop_contaminated
from linkrank.llm.packing import pack_documents
from linkrank.llm.queries import (
    BYTE_TOKENIZER,
    ids_checksum,
    load_vocabulary,
    read_table,
    read_training_labels,
)
from linkrank.llm.secret_scan import redact_secrets
from linkrank.llm.simhash import drop_near_duplicates
from linkrank.llm.toxicity import drop_toxic, train_toxicity
from linkrank.plans.checkpoints import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or higher. Null text is scored as an empty string."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster. Null and blank texts share a cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``, preserving all rows and nulls."""
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids.

    Null text is encoded as just the end-of-text token.
    """
    vocabulary = load_vocabulary(spark, BYTE_TOKENIZER)
    return pack_documents(docs, vocabulary, capacity=1024).select(
        "*", ids_checksum(vocabulary)
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    stage_ckpt = None
    for _, stage in STAGES:
        stage_ckpt = materialize(stage(spark, docs, sf_dir)).replacing(stage_ckpt)
        docs = stage_ckpt.rows
    return docs

"""Corpus operators with default settings, applied to a directory of Parquet tables.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR``
environment variable. The two randomised searches come with DuckDB SQL reference queries that
compute their exact results.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.columns import text_bytes
from linkrank.llm.decontamination import contamination_report
from linkrank.llm.embedding_dedup import embedding_groups
from linkrank.llm.encoding import Vocabulary
from linkrank.llm.packing import pack_documents
from linkrank.llm.repeats import remove_repeats
from linkrank.llm.secret_scan import PATTERNS, scan_secrets
from linkrank.llm.sharding import shard_documents
from linkrank.llm.simhash import simhash_groups
from linkrank.llm.token_counts import count_tokens
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.toxicity import score_toxicity, train_toxicity
from linkrank.llm.workers import flatten_bytes
from linkrank.plans.checkpoints import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(
    spark: SparkSession, filename: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the vocabulary from the given tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {filename}"
        )
    return Vocabulary.load(spark, os.path.join(directory, filename))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding those of held-out documents."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def ids_checksum(vocabulary: Vocabulary) -> Column:
    """Return ``ids_crc32``, the CRC-32 of the ``ids`` column as little-endian 32-bit integers."""
    id_type = vocabulary.id_type

    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        id_arrays = (
            data[start:end].view(id_type)
            for start, end in zip(offsets[:-1], offsets[1:])
        )
        return pa.array(
            [zlib.crc32(values.astype("<u4")) for values in id_arrays], pa.int64()
        )

    return crc32("ids").alias("ids_crc32")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    vocabulary = load_vocabulary(spark, BYTE_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary, capacity=1024
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        ids_checksum(vocabulary),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Arrow token files, then read them back and summarise each document."""
    vocabulary = load_vocabulary(spark, BYTE_TOKENIZER, tokenizer_dir)
    output_dir = create_scratch_dir(spark).path
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, output_dir)
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", ids_checksum(vocabulary))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    return shard_documents(read_table(spark, data_dir, "documents"), n_shards=8).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 2,048 tokens."""
    vocabulary = load_vocabulary(spark, WORD_TOKENIZER, tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary, limit=2048
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (same label, cosine similarity >= 0.93) and component."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.93)


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON reached.vec_id = links.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts, a digest of those matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal statistics per document."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark, shingle_words=5, threshold=0.8)


BENCHMARK_LEAKS_SQL = r"""
WITH
texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
    QUALIFY NOT is_item OR id = min(id) OVER (PARTITION BY is_item, words)),
shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER run AS shingle
    FROM (SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW run AS (PARTITION BY is_item, id ORDER BY place ROWS 4 PRECEDING)
    QUALIFY count(*) OVER run = 5),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n
    FROM shingles WHERE is_item),
leaks AS (
    SELECT id AS doc_id, item_id, count(*) / n AS share FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item GROUP BY id, item_id, n HAVING 5 * count(*) >= 4 * n)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment,
       first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and group (Hamming distance <= 3)."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )

"""Finding benchmark items inside documents, in built-in functions only.

The *containment* of an item is the share of its distinct word shingles that a document has. Its
Jaccard similarity to a long document is tiny even then, so no one MinHash signature length suits
all pairs. As in Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (2016), documents and items are
partitioned by size, and the threshold is turned into parameters for each two partitions.

Signatures are bottom-k MinHash: the k least shingle hashes. A pair is a candidate if its signatures
meet, which they do when both hold the least hash that the two texts share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.columns import (
    DOC_KEY,
    document_key,
    with_document_key,
    let,
    broadcast_if_small,
    shingles,
    text_or_empty,
)
from linkrank.plans.checkpoints import materialize

PARTITIONS_PER_DOUBLING = 4

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Guards a product such as 0.8 * 15 against being rounded up past a whole number.
_EPSILON = 1e-9


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """``(key_id, key_text, item_id, containment)`` for each item that a document contains.

    Words are runs of letters and digits, in lower case. The containment is exact and at least
    ``threshold``; such a pair is missed with a probability of at most ``miss_rate``, which may be
    0. ``benchmark`` has ``item_id`` and ``text``. Items with the same words count once, under
    their least id. A null text, or one with fewer than ``shingle_words`` words, matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = materialize(
        _build_item_signatures(benchmark, shingle_words, threshold, miss_rate),
        widest=F.max("document_share"),
    )
    texts = docs.select(*document_key(), _words().alias("words"))
    candidates = _find_candidate_pairs(
        texts, items.rows, shingle_words, items.metrics["widest"] or 0.0
    )
    return _verify_candidates(
        materialize(candidates).rows, docs, items.rows, shingle_words, threshold
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``(doc_id, contaminated, n_items, containment, item_id)`` for each row.

    The last two tell of the best contained item of :func:`find_leaks`, the one with the least id
    in a tie; they are 0 and null for a clean document. Null and empty texts are clean, as is all
    of a corpus for an empty benchmark. Ids may be null, each repeated row gets its own result,
    other columns are left out, and an empty table gives an empty result.
    """
    best = F.min(F.struct((-F.col("containment")).alias("negated"), "item_id"))
    per_document = find_leaks(docs, benchmark, **options).groupBy(*DOC_KEY)
    leaks = broadcast_if_small(
        per_document.agg(F.count("*").alias("n_items"), best.alias("best")), 32
    )
    flagged = docs.select("doc_id", *document_key()).join(leaks, DOC_KEY, "left")
    return flagged.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(-best.negated, 0d) AS containment",
        "best.item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows that :func:`contamination_report` calls clean, with all their columns."""
    leaking = broadcast_if_small(
        find_leaks(docs, benchmark, **options).select(*DOC_KEY).distinct()
    )
    return with_document_key(docs).join(leaking, DOC_KEY, "left_anti").select("row.*")


def _build_item_signatures(
    benchmark: DataFrame, width: int, threshold: float, miss_rate: float
) -> DataFrame:
    """The distinct items, with the signature lengths that their size partitions call for.

    A containing document lacks few of an item's hashes, so one more than that many of the least
    are sure to include a shared one. And all shared hashes lie beyond the least ``document_share``
    of the document's only with the probability ``miss_rate``.
    """
    texts = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") >= width
    )
    items = texts.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = items.withColumn("hashes", _sorted_shingle_hashes(width))
    lower, upper = _partition_bounds(F.size("hashes"))
    may_lack = F.floor((1 - threshold) * upper + _EPSILON).cast("int")
    least_shared = F.greatest(F.floor(threshold * lower), F.lit(1))
    return items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        _distinct_shingles(width).alias("shingles"),
        F.slice("hashes", 1, may_lack + 1).alias("signature"),
        (1 - F.pow(miss_rate, 1 / least_shared)).alias("document_share"),
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, width: int, widest: float
) -> DataFrame:
    """Pairs of a document and an item whose signatures, cut for their partitions, meet."""

    def signed(hashes: Column) -> Column:
        _, upper = _partition_bounds(F.greatest(F.size(hashes), F.lit(1)))
        signature = F.slice(hashes, 1, F.ceil(widest * upper).cast("int"))
        return F.struct(upper.alias("upper"), signature.alias("signature"))

    signatures = texts.select(
        *DOC_KEY, F.inline(F.array(let(_sorted_shingle_hashes(width), signed)))
    )
    probes = signatures.select(
        *DOC_KEY, "upper", F.posexplode("signature").alias("place", "hash")
    )
    index = items.select("item", "document_share", F.explode("signature").alias("hash"))
    met = probes.join(broadcast_if_small(index), "hash").filter(
        "place < document_share * upper"
    )
    return met.select(*DOC_KEY, "item").distinct()


def _verify_candidates(
    candidates: DataFrame,
    docs: DataFrame,
    items: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """The candidates' containment, from the shingles themselves rather than their hashes."""
    suspects = broadcast_if_small(candidates.select(*DOC_KEY).distinct())
    texts = docs.select(*document_key(), "text").join(suspects, DOC_KEY, "left_semi")
    held = texts.select(*DOC_KEY, _words().alias("words")).select(
        *DOC_KEY, F.explode(_distinct_shingles(width)).alias("shingle")
    )
    known = items.select(F.explode("shingles").alias("shingle")).distinct()
    held = held.join(
        broadcast_if_small(known, F.octet_length("shingle")), "shingle", "left_semi"
    )

    item_bytes = F.octet_length(F.array_join("shingles", " " * 16))
    asked = candidates.join(
        broadcast_if_small(items.drop("signature"), item_bytes), "item"
    ).selectExpr(
        *DOC_KEY,
        "item",
        "item_id",
        "size(shingles) AS n",
        "explode(shingles) AS shingle"
    )
    shared = asked.join(held, [*DOC_KEY, "shingle"], "left_semi").groupBy(
        *DOC_KEY, "item", "item_id", "n"
    )
    contained = shared.count().filter(
        F.col("count") >= threshold * F.col("n") - _EPSILON
    )
    return contained.selectExpr(*DOC_KEY, "item_id", "count / n AS containment")


def _partition_bounds(size: Column) -> tuple[Column, Column]:
    partition = F.floor(PARTITIONS_PER_DOUBLING * F.log2(size))
    return tuple(
        F.pow(2, (partition + end) / PARTITIONS_PER_DOUBLING) for end in (0, 1)
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _sorted_shingle_hashes(width: int) -> Column:
    hashes = shingles(F.col("words"), width, lambda words: F.xxhash64(*words))
    return F.sort_array(F.array_distinct(hashes))


def _distinct_shingles(width: int) -> Column:
    return F.array_distinct(
        shingles(F.col("words"), width, lambda words: F.concat_ws(" ", *words))
    )

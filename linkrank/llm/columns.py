"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import materialize
from linkrank.plans.skew import salted_join

DOC_KEY = ["key_id", "key_text"]

MAX_BROADCAST_BYTES = 32_000_000
_ROW_OVERHEAD_BYTES = 64

# Duplicate groups with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 128


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` aliased as ``text``, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_bytes() -> Column:
    """Return the UTF-8 bytes of :func:`text_or_empty`."""
    return text_or_empty().cast("binary")


def document_key() -> list[Column]:
    """Return two non-null longs that identify a document even if its id is null or duplicated."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key_id"),
        F.xxhash64(F.col("doc_id").isNull(), text_or_empty()).alias("key_text"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting the original columns in ``row`` to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize a table to be joined with documents, and add a broadcast hint if it is small.

    Broadcasting avoids shuffling the document text. Above ``MAX_BROADCAST_BYTES`` the join falls
    back to a shuffle. ``payload_bytes`` is the size of a row's arrays and strings.
    """
    materialized = materialize(
        df, n_bytes=F.sum(F.lit(_ROW_OVERHEAD_BYTES).cast("long") + payload_bytes)
    )
    if (materialized.metrics["n_bytes"] or 0) <= MAX_BROADCAST_BYTES:
        return F.broadcast(materialized.rows)
    return materialized.rows


def salted_group_join(
    members: DataFrame,
    groups: DataFrame,
    on: str | Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join each member to its group's single row, salting large groups to mitigate skew.

    Group sizes come from the ``count`` column of ``sizes`` if given, otherwise of ``groups``.
    """
    counts = groups if sizes is None else sizes
    lookup = groups.drop("count")
    return salted_join(
        members, lookup, on, key_counts=counts, rows_per_salt=ROWS_PER_SALT
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas inside ``body`` refer to it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def shingles(
    words: Column, width: int, func: Callable[[list[Column]], Column]
) -> Column:
    """Apply ``func`` to every shingle (n-gram) of ``width`` consecutive words."""

    def build_shingles(tokens: Column) -> Column:
        starts = indices(F.size(tokens) - width + 1)
        return F.transform(
            starts,
            lambda start: func([tokens[start + offset] for offset in range(width)]),
        )

    return let(words, build_shingles)


def merge_adjacent_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive structs of a sorted array wherever ``should_merge(prev, span)`` is true.

    A merged struct has the fields of its first span and the ``end`` of its last.
    """

    def merge(parts: Column) -> Column:
        last_index = F.size(parts) - 1
        first_spans = F.filter(
            parts, lambda span, i: (i == 0) | ~should_merge(parts[i - 1], span)
        )
        last_spans = F.filter(
            parts, lambda span, i: (i == last_index) | ~should_merge(span, parts[i + 1])
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(spans, merge)


def union_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint ``(start, end)`` spans."""
    sorted_spans = F.zip_with(
        F.sort_array(spans["start"]),
        F.sort_array(spans["end"]),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return merge_adjacent_spans(
        sorted_spans, lambda prev, span: span["start"] <= prev["end"]
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of the text with ``replacement``. Spans must be sorted byte ranges."""

    def splice(data: Column, byte_ranges: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(byte_ranges["end"], 0),
            F.array_append(byte_ranges["start"], F.length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, replacement)

    return let(
        text.cast("binary"),
        lambda data: let(spans, lambda byte_ranges: splice(data, byte_ranges)),
    )

"""Finding and redacting secrets, in built-in functions only.

Three patterns find the usual forms. Beyond them, every long run of key-like symbols goes through a
battery of randomness tests, and is a secret of the kind ``random`` unless it is shown to have
structure. The tests have little power on short strings and much on long ones, so the procedure of
Benjamini and Hochberg sets a cut-off for each band of lengths, over the whole corpus.
"""

import math
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import replace_spans, let, union_spans, text_or_empty
from linkrank.llm.randomness import ALL_SYMBOLS, log_p_value

# For each kind: its pattern, the group that is the secret and ends the match, and its least length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]

CANDIDATE_PATTERN = f"[{re.escape(ALL_SYMBOLS)}]{{20,}}"

# P-values are counted on a grid: a grade is this fraction of a natural logarithm.
GRADES_PER_LOG_UNIT = 16
MAX_GRADE = 1024

# Measures a string in the unit of the offsets: code points or bytes.
LengthFn = Callable[[Column], Column]


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, whole_matches: bool = False
) -> DataFrame:
    """``(doc_id, secrets)`` for each row; a secret is a struct of ``start``, ``end`` and ``kind``.

    Offsets count code points, and the end is exclusive. The span of an assignment is its value;
    with ``whole_matches`` it starts at the keyword. Secrets are listed by start and then in the
    order of ``KINDS``; those of different kinds may overlap. Among the strings dismissed as
    structured, the expected share of random ones is at most ``false_discovery_rate``, as far as
    the tests' normal approximations hold.

    A null or empty text has no secrets. Null ids and repeated rows pass through, other columns are
    left out, and an empty table gives an empty result.
    """
    cutoffs = compute_structure_cutoffs(docs, false_discovery_rate)
    secrets = extract_secrets(text_or_empty(), cutoffs, whole_matches=whole_matches)
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    marker: str = "<SECRET>",
    false_discovery_rate: float = 0.01,
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns, with ``marker`` in place of each secret of :func:`scan_secrets`.

    Secrets that overlap or touch share one marker. If the table has the ``length_column``, it gets
    the new length of a changed text. Other rows stay as they are, those with a null or empty text
    too. Repeated rows are treated alike, and an empty table stays empty.
    """
    text = F.make_valid_utf8(text_or_empty())
    redacted = let(
        extract_secrets(
            text, compute_structure_cutoffs(docs, false_discovery_rate), F.octet_length
        ),
        lambda found: F.when(
            F.size(found) > 0, replace_spans(text, union_spans(found), marker)
        ),
    )
    rows = docs.select(F.struct("*").alias("row"), redacted.alias("redacted"))
    changes = {"text": F.col("redacted"), length_column: F.length("redacted")}
    columns = {name: F.col("row")[name] for name in docs.columns}
    for name in changes.keys() & columns.keys():
        columns[name] = F.coalesce(
            changes[name].cast(docs.schema[name].dataType), columns[name]
        )
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def compute_structure_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """For each band of lengths, the least grade at which a candidate counts as structured."""
    candidates = docs.select(
        F.explode(_extract_matches(text_or_empty(), CANDIDATE_PATTERN)).alias("value")
    )
    value = F.col("value")
    grades = candidates.groupBy(
        _length_band(value).alias("band"), _structure_grade(value).alias("grade")
    ).count()
    band = Window.partitionBy("band")
    share = F.sum("count").over(band.orderBy(F.desc("grade"))) / F.sum("count").over(
        band
    )
    passing = grades.withColumn("share", share).filter(
        F.exp(-F.col("grade") / GRADES_PER_LOG_UNIT)
        <= false_discovery_rate * F.col("share")
    )
    return dict(passing.groupBy("band").min("grade").collect())


def extract_secrets(
    text: Column,
    cutoffs: Mapping[int, int],
    length: LengthFn = F.length,
    whole_matches: bool = False,
) -> Column:
    """The sorted secrets of a text. A band without a cut-off has no structured strings."""
    by_band = F.lit([cutoffs.get(band, MAX_GRADE + 1) for band in range(64)])
    random = F.filter(
        _locate_matches(text, CANDIDATE_PATTERN, length),
        lambda match: _structure_grade(match["value"])
        < by_band[_length_band(match["value"])],
    )
    found = F.concat(
        *(_extract_by_pattern(text, kind, length, whole_matches) for kind in PATTERNS),
        F.transform(
            random, lambda match: _make_span("random", match["end"], match["value"])
        ),
    )
    return F.transform(
        F.sort_array(found), lambda secret: secret.dropFields("precedence")
    )


def _extract_by_pattern(
    text: Column, kind: str, length: LengthFn, whole_matches: bool
) -> Column:
    pattern, group, least = PATTERNS[kind]

    def secret(match: Column) -> Column:
        return F.regexp_extract(match["value"], pattern, group)

    return F.transform(
        F.filter(
            _locate_matches(text, pattern, length),
            lambda match: F.length(secret(match)) >= least,
        ),
        lambda match: _make_span(
            kind, match["end"], match["value"] if whole_matches else secret(match)
        ),
    )


def _make_span(kind: str, end: Column, secret: Column) -> Column:
    return F.struct(
        (end - F.length(secret)).alias("start"),
        F.lit(KINDS.index(kind)).alias("precedence"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _locate_matches(text: Column, pattern: str, length: LengthFn) -> Column:
    """The ``value`` and ``end`` of each match, from the lengths of the matches and their gaps."""

    def with_ends(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(gaps, matches, lambda a, b: length(a) + length(b))
        )
        return F.zip_with(
            matches, ends, lambda a, b: F.struct(a.alias("value"), b.alias("end"))
        )

    return let(
        _extract_matches(text, pattern),
        lambda matches: F.when(F.size(matches) > 0, with_ends(matches)).otherwise(
            F.array()
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Prefix sums by doubling, which stays fast for a text with very many matches."""

    def doubled(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda x, at: x + F.coalesce(F.get(sums, at - reach), F.lit(0))
        )

    def scan(bound: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(bound)).cast("int")), bound, doubled
        )

    return let(values, scan)


def _length_band(value: Column) -> Column:
    """Two bands for each doubling of the length."""
    return (F.log(F.length(value) + 0.5) / math.log(math.sqrt(2))).cast("int")


def _structure_grade(value: Column) -> Column:
    return F.least(-GRADES_PER_LOG_UNIT * log_p_value(value), F.lit(MAX_GRADE)).cast(
        "int"
    )

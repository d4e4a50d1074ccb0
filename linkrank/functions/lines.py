"""Parsing and formatting for the two text formats: edge lists and rank reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An edge line starts with two signed decimal integers; any further whitespace-separated text
# is ignored. In Java regexes, \d and \s match ASCII characters only.
EDGE_LINE_PATTERN = r"\A([+-]?\d++)\s++([+-]?\d++)(?:\s|\z)"

# Error reasons for invalid lines. The first matching pattern determines the reason.
LINE_ERROR_PATTERNS = {
    "blank": r"\A\s*+\z",
    "indented": r"\A\s",
    "comment": r"\A#",
    "one_field": r"\A\S++\s*+\z",
    "out_of_range": EDGE_LINE_PATTERN,
}

# A report line is "(node, rank)".
RANK_LINE_PATTERN = r"\A\((-?\d+), (\S+)\)\z"


def parse_edge_line(line: Column) -> Column:
    """Parse an edge line into ``struct(src, dst)``. Fields that aren't 64-bit integers are null."""
    return F.struct(
        F.regexp_extract(line, EDGE_LINE_PATTERN, 1).try_cast("long").alias("src"),
        F.regexp_extract(line, EDGE_LINE_PATTERN, 2).try_cast("long").alias("dst"),
    )


def classify_line_error(line: Column) -> Column:
    """Return the error reason for an invalid edge line."""
    reasons = (
        F.when(line.rlike(pattern), name)
        for name, pattern in LINE_ERROR_PATTERNS.items()
    )
    return F.coalesce(*reasons, F.lit("not_integers"))


def format_rank_line(node: Column, rank: Column) -> Column:
    """Format a node's report line, with enough precision for the rank to round-trip exactly."""
    return F.concat(
        F.lit("("), node.cast("string"), F.lit(", "), rank.cast("string"), F.lit(")")
    )


def parse_rank_line(line: Column) -> Column:
    """Parse a report line into ``struct(node, rank)``. A malformed line fails the job."""
    parsed = F.struct(
        F.regexp_extract(line, RANK_LINE_PATTERN, 1).cast("long").alias("node"),
        F.regexp_extract(line, RANK_LINE_PATTERN, 2).cast("double").alias("rank"),
    )
    error_message = F.format_string("not a rank report line: '%s'", line)
    return F.when(line.rlike(RANK_LINE_PATTERN), parsed).otherwise(
        F.raise_error(error_message)
    )

"""Read and write edge-list text files: no header, one ``<follower> <followed>`` pair per line."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.checks import expand_struct_once, require_endpoints
from linkrank.functions.lines import parse_edge_line, classify_line_error
from linkrank.plans.checkpoints import cached

_BOM = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line)`` rows from a text file, folder or glob, given as a path or URI."""
    text_df = spark.read.text(str(path))
    return text_df.select(
        _decoded_file_name().alias("file_name"), F.col("value").alias("line")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, line)`` rows from text files as they arrive in a folder."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text_df = reader.text(str(folder))
    return text_df.select(
        _decoded_file_name().alias("file_name"), F.col("value").alias("line")
    )


def write_lines(
    lines: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Append the ``line`` column to a folder of text files."""
    writer = lines.select(*partition_by, _escape_leading_bom()).write.mode("append")
    writer.partitionBy(*partition_by).text(str(folder))


def parse_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the ``line`` column and add ``is_valid``, ``src`` and ``dst`` columns.

    A valid line starts with two 64-bit decimal integers separated by ASCII whitespace, with no
    indentation. Signs, leading zeros and extra fields are accepted. Invalid lines get null
    endpoints or, if ``strict``, fail the job with an error that quotes the line.
    """
    edge = parse_edge_line(F.col("line"))
    if strict:
        location = (
            [F.lit(" in "), F.col("file_name")] if "file_name" in lines.columns else []
        )
        error_msg = F.concat_ws(
            "", F.lit("invalid edge line '"), "line", F.lit("'"), *location
        )
        edge = require_endpoints(edge, error_msg)
    parsed = lines.select("*", expand_struct_once(edge))
    is_valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    endpoints = [F.when(is_valid, F.col(name)).alias(name) for name in ("src", "dst")]
    return parsed.select(*lines.columns, is_valid.alias("is_valid"), *endpoints)


def read_edge_list(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read ``(src, dst)`` from every valid line of the text files at a path or URI."""
    return (
        parse_edges(read_lines(spark, path), strict)
        .filter("is_valid")
        .select("src", "dst")
    )


@contextmanager
def split_lines(
    lines: DataFrame, strict: bool = False, carry: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid edges as ``(src, dst, *carry)``, and the invalid rows with a ``reason``.

    Inside the block, both read from one cached DataFrame that retains text only for invalid lines.
    """
    is_invalid = ~F.col("is_valid")
    masked_cols = {
        name: F.when(is_invalid, F.col(name))
        for name in lines.columns
        if name not in carry
    }
    with cached(parse_edges(lines, strict).withColumns(masked_cols)) as parsed:
        edges = parsed.filter("is_valid").select("src", "dst", *carry)
        reason = classify_line_error(F.col("line")).alias("reason")
        yield edges, parsed.filter(is_invalid).select(*lines.columns, reason)


def _escape_leading_bom() -> Column:
    """Double a line's leading byte order mark, since reading strips one at the start of a file."""
    line = F.col("line")
    return (
        F.when(line.startswith(_BOM), F.concat(F.lit(_BOM), line))
        .otherwise(line)
        .alias("line")
    )


def _decoded_file_name() -> Column:
    """Return the decoded input file name, which Spark reports in percent-encoded form."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )

"""Read the change log as a stream, and replay stored input through a streaming job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.numbers import sum_columns
from linkrank.plans.checkpoints import create_scratch_dir
from linkrank.sources.edge_files import stream_lines, write_lines
from linkrank.sources.tables import SCHEMAS

StartStream = Callable[[DataFrame], StreamingQuery]


def stream_events(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream follow events from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(SCHEMAS["follow_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def round_trip_text_files(lines: DataFrame) -> DataFrame:
    """Write stored ``(file_name, line)`` rows as text files, and read both columns back from them.

    Each file becomes a partition directory of part files, so no single task handles a large file.
    """
    folder = create_scratch_dir(lines.sparkSession).path
    # Escape names so they are path-safe and not inferred as numeric, date or null partition values.
    escaped_name = F.concat(
        F.lit("@"), F.translate(F.url_encode("file_name"), "%", "~")
    )
    write_lines(lines.withColumn("parts_of", escaped_name), folder, ["parts_of"])
    file_name = F.url_decode(F.translate(F.expr("substring(parts_of, 2)"), "~", "%"))
    return (
        lines.sparkSession.read.text(folder)
        .select(file_name, "value")
        .toDF("file_name", "line")
    )


def split_into_batches(
    df: DataFrame, order_col: Column, n_batches: int
) -> list[DataFrame]:
    """Split all rows into similarly sized batches by approximate quantiles of a numeric column."""
    if n_batches == 1:
        return [df]
    quantiles = [index / n_batches for index in range(1, n_batches)]
    bounds = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or [0]
    batch_index = sum_columns(
        F.when(order_col > bound, 1).otherwise(0) for bound in bounds
    )
    return [df.filter(batch_index == index) for index in range(n_batches)]


def split_events_into_batches(events: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split follow events into batches by ingestion time (``logged_at``)."""
    return split_into_batches(events, F.unix_micros("logged_at"), n_batches)


def replay_events(events: DataFrame, start_query: StartStream, n_batches: int) -> None:
    """Backfill a streaming job from stored events, restarting the query for each batch."""
    spark = events.sparkSession
    input_dir = create_scratch_dir(spark)
    for batch in split_events_into_batches(events, n_batches):
        batch.write.mode("append").parquet(input_dir.path)
        start_query(stream_events(spark, input_dir.path)).awaitTermination()
    input_dir.remove()


def replay_lines(lines: DataFrame, start_query: StartStream, n_batches: int) -> None:
    """Backfill a streaming job from stored edge lines, batched as text in ``line_id`` order."""
    spark = lines.sparkSession
    input_dir = create_scratch_dir(spark)
    for batch in split_into_batches(lines, F.col("line_id"), n_batches):
        write_lines(batch, input_dir.path)
        start_query(stream_lines(spark, input_dir.path)).awaitTermination()
    input_dir.remove()

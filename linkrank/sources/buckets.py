"""Read and write bucketed Parquet folders, so that joins on the bucket key avoid a shuffle.

Spark tracks bucketing only in its catalog. A folder is registered as an external table just long
enough to write it or plan a read, so its files do not depend on a metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Default value of spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


def get_bucket_id(key: Sequence[str], n_buckets: int) -> Column:
    """Return the ID of the bucket that Spark assigns to a row."""
    return F.pmod(F.hash(*key), F.lit(n_buckets))


def write_buckets(
    df: DataFrame, folder: str, key: Sequence[str], n_buckets: int
) -> None:
    """Write a DataFrame to a new folder with one sorted file per bucket."""
    with _external_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key).sortBy(*key)
        )
        writer.saveAsTable(table_name, "parquet", path=folder)


def read_buckets(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a folder written by :func:`write_buckets` with the same key and bucket count."""
    key_columns = ", ".join(f"`{column}`" for column in key)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(table_name).select(*schema.names)


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"linkrank_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

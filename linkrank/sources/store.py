"""A table store with atomic commits for job output.

Overwriting a folder in place loses the old table if the job fails midway. Jobs therefore write to
new folders, then add a small manifest to ``_commits`` that lists the folders of each table::

    <store>/_commits/0000000002.json
    <store>/ranks/0000000001-9f3a61c2/part-*.parquet      replaced, no longer listed
    <store>/ranks/0000000002-07be44d1/part-*.parquet      current

Readers use the latest commit, so they never see partial writes. This module never deletes files;
:meth:`TableStore.unused_folders` lists what a retention job may remove, and all commit files must
be retained. A store supports one writer at a time.

Bucketing and partitioning avoid shuffling a large table on every batch. A keyed table consists of
two identically bucketed folders: a base, and a delta of the rows changed since. An append-only log
can be partitioned, so that a batch reads only the partitions it needs.
"""

import json
import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.sources import filesystem
from linkrank.sources.buckets import (
    MAX_BUCKETS,
    get_bucket_id,
    read_buckets,
    write_buckets,
)

# Compact a log's new folders into one once there are this many. Compacted folders are left as is.
FOLDERS_PER_MERGE = 64

MAX_BUCKET_BYTES = 256_000_000
# Lookups use a shuffle hash join up to this many keys per bucket, and a sort-merge join above it.
MAX_HASHED_KEYS = 1_000_000

_BUCKET = "_bucket"
_COMMIT = "_commit"
_DELETED = "_deleted"
_FOLDER_NAME_PATTERN = re.compile(r"\d{10}-[0-9a-f]{8}")


@dataclass(frozen=True)
class _TableEntry:
    """Table metadata in a commit file. A log's first ``n_settled`` folders are never rewritten."""

    schema: dict
    format: str = "parquet"
    key: list[str] = field(default_factory=list)
    n_buckets: int = 0
    folders: list[str] = field(default_factory=list)
    n_settled: int = 0


class TableStore:
    """A job's tables, stored under any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def latest(self) -> "Snapshot":
        """Return the snapshot at the latest commit, or an empty one if there are no commits."""
        commit_number = self._count_commits()
        if not commit_number:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(
            filesystem.read_text(self.spark, self._commit_file(commit_number))
        )
        tables = {
            name: _TableEntry(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, commit_number, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.latest().read(name)

    @contextmanager
    def commit(self, **notes: Any) -> Iterator["Commit"]:
        """Update tables and notes atomically. Nothing is committed if the block raises."""
        snapshot = self.latest()
        commit = Commit(
            self, snapshot.number + 1, snapshot.tables, snapshot.notes | notes
        )
        yield commit
        tables = {name: asdict(table) for name, table in commit.tables.items()}
        manifest_json = json.dumps({"notes": commit.notes, "tables": tables}, indent=1)
        filesystem.publish_text(
            self.spark, self._commit_file(commit.number), manifest_json
        )

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted folders, which can be deleted once no job is using them."""
        snapshot = self.latest()
        referenced_folders = {
            f"{self.path}/{name}/{folder.partition('/')[0]}"
            for name, table in snapshot.tables.items()
            for folder in table.folders
        }
        all_folders = [
            f"{self.path}/{name}/{folder}"
            for name in filesystem.list_names(self.spark, self.path)
            for folder in filesystem.list_names(self.spark, f"{self.path}/{name}")
            if _FOLDER_NAME_PATTERN.fullmatch(folder)
        ]
        return [folder for folder in all_folders if folder not in referenced_folders]

    def _count_commits(self) -> int:
        """Count commits by exponential search, which relies on contiguous commit numbers.

        This avoids listing the many commit files of a long-running stream.
        """

        def is_missing(commit_number: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:010d}.json"


@dataclass
class Snapshot:
    """The tables and notes of a store as of one commit."""

    store: TableStore
    number: int
    tables: dict[str, _TableEntry]
    notes: dict[str, Any]

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        return [
            f"{self.store.path}/{name}/{folder}" for folder in self._table(name).folders
        ]

    def read(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read a table. ``key_filter`` selects rows by key and is applied to each file scan."""
        folders = self.folders(name)
        table = self.tables[name]
        key_filter = key_filter or (lambda rows: rows)
        if not table.key:
            return key_filter(self._load(folders, table))
        rows, *deltas = (
            key_filter(self._load_buckets(folder, table)) for folder in folders
        )
        for delta in deltas:
            rows = rows.join(delta, table.key, "left_anti").unionByName(delta)
        return rows.filter(~F.col(_DELETED)).drop(_BUCKET, _COMMIT, _DELETED)

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a keyed table that match ``keys``. ``keys`` is evaluated twice.

        The keys are repartitioned to match the buckets, so stored rows are never shuffled. Files
        of the other buckets are skipped using their Parquet statistics.
        """
        table = self._table(name)
        schema = StructType.fromJson(table.schema).toNullable()
        # Cast to the stored key types: an int and a long of the same value hash differently.
        keys = keys.to(StructType([schema[column] for column in table.key]))
        bucket_counts = dict(
            keys.groupBy(get_bucket_id(table.key, table.n_buckets)).count().collect()
        )
        join_hint = (
            "merge"
            if max(bucket_counts.values(), default=0) > MAX_HASHED_KEYS
            else "shuffle_hash"
        )
        bucketed_keys = keys.repartition(table.n_buckets, *table.key).hint(join_hint)
        bucket_filter = (
            F.col(_BUCKET).isin(list(bucket_counts))
            if len(bucket_counts) < table.n_buckets
            else F.lit(True)
        )
        return self.read(
            name,
            lambda rows: rows.filter(bucket_filter).join(
                bucketed_keys, table.key, "semi"
            ),
        )

    def read_partitions(self, name: str, values: Iterable[int]) -> DataFrame:
        """Read the given partitions of a log without listing any other folder."""
        partition_values = set(map(str, values))
        folders = [
            path
            for path in self.folders(name)
            if path.rpartition("=")[2] in partition_values
        ]
        return self._load(folders, self.tables[name])

    def _table(self, name: str) -> _TableEntry:
        if name not in self.tables:
            raise FileNotFoundError(f"{self.store.path} has no table {name!r}")
        return self.tables[name]

    def _load(self, folders: list[str], table: _TableEntry) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        return self.store.spark.read.load(folders, table.format, schema).select(
            *schema.names
        )

    def _load_buckets(self, folder: str, table: _TableEntry) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(table.schema)
        folder = filesystem.qualify_path(spark, folder)
        return read_buckets(spark, folder, schema, table.key, table.n_buckets)


class Commit(Snapshot):
    """Pending changes, not yet visible to readers. Each write reads back and returns its rows."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``."""
        folder, path = self._new_folder(name)
        rows.write.save(path, format, partitionBy=list(partition_by) or None)
        self.tables[name] = _TableEntry(
            rows.schema.jsonValue(), format, folders=[folder]
        )
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Append rows to a log. An integer ``partition`` column is stored only in folder names."""
        schema = (rows.drop(partition) if partition else rows).schema.jsonValue()
        table = self.tables.get(name) or _TableEntry(schema)
        compacted = table.folders[: table.n_settled]
        uncompacted = table.folders[table.n_settled :]
        if len(set(map(_parse_commit_number, uncompacted))) >= FOLDERS_PER_MERGE:
            rows_to_compact = self._load(self.folders(name)[table.n_settled :], table)
            if partition:
                partition_value = F.regexp_extract(
                    "_metadata.file_path", r"=(-?\d+)/[^/]+$", 1
                )
                rows_to_compact = rows_to_compact.withColumn(partition, partition_value)
            compacted += self._write_log(name, rows_to_compact, partition)
            table = replace(table, folders=compacted, n_settled=len(compacted))
        new_folders = self._write_log(name, rows, partition)
        self.tables[name] = replace(table, folders=table.folders + new_folders)
        return self._load(self.folders(name)[len(table.folders) :], table)

    def insert_new(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert the rows whose key is not yet in the table. Keys in ``rows`` must be unique."""
        if name in self.tables:
            rows = rows.join(self.lookup(name, rows), list(key), "left_anti")
        return self.upsert(name, rows, key)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        delete: Column | bool = False,
    ) -> DataFrame:
        """Insert or update rows by key, or delete the key where ``delete`` is true.

        Keys must be unique and contain no nulls. The rows are merged into the table's delta, and
        the base is unchanged until compaction. A new table gets as many buckets as the session
        has shuffle partitions.
        """
        metadata_cols = {
            _COMMIT: F.lit(self.number),
            _DELETED: F.lit(delete).eqNullSafe(True),
        }
        updates = rows.select(*key, *rows.drop(*key).columns).withColumns(metadata_cols)
        if name not in self.tables:
            n_buckets = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
            return self._write_buckets(name, updates, key, n_buckets).select(
                *rows.columns
            )

        if _parse_commit_number(self.tables[name].folders[-1]) == self.number:
            raise ValueError(f"table {name!r} was already changed in this commit")
        self._fold_if_due(name)
        table = self.tables[name]
        for folder in self.folders(name)[1:]:
            updates = _updated(self._load_buckets(folder, table), updates, table)
        delta = self._write_buckets(
            name, updates, key, table.n_buckets, table.folders[:1]
        )
        return delta.filter(F.col(_COMMIT) == self.number).select(*rows.columns)

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def _fold_if_due(self, name: str) -> None:
        """Compact into a new base once delta rewrites have cost about as much as compaction."""
        table = self.tables[name]
        if len(table.folders) < 2:
            return
        base_bytes, delta_bytes = (
            filesystem.get_folder_size(self.store.spark, path)
            for path in self.folders(name)
        )
        n_rewrites = _parse_commit_number(table.folders[1]) - _parse_commit_number(
            table.folders[0]
        )
        if n_rewrites * delta_bytes / 2 >= base_bytes:
            rows = self.read(name).withColumns(
                {_COMMIT: F.lit(0), _DELETED: F.lit(False)}
            )
            n_buckets = max(
                table.n_buckets,
                math.ceil((base_bytes + delta_bytes) / MAX_BUCKET_BYTES),
            )
            self._write_buckets(name, rows, table.key, n_buckets)

    def _write_buckets(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        n_buckets: int,
        base_folders: Sequence[str] = (),
    ) -> DataFrame:
        (folder, path), n_buckets = self._new_folder(name), min(n_buckets, MAX_BUCKETS)
        if base_folders:
            stored_schema = StructType.fromJson(self.tables[name].schema)
            rows = rows.to(
                StructType(
                    [column for column in stored_schema if column.name != _BUCKET]
                )
            )
        rows = rows.withColumn(_BUCKET, get_bucket_id(key, n_buckets))
        write_buckets(
            rows, filesystem.qualify_path(self.store.spark, path), key, n_buckets
        )
        schema = rows.schema.toNullable().jsonValue()
        self.tables[name] = _TableEntry(
            schema, "parquet", list(key), n_buckets, [*base_folders, folder]
        )
        return self._load_buckets(path, self.tables[name])

    def _write_log(
        self, name: str, rows: DataFrame, partition: str | None
    ) -> list[str]:
        """Write rows to a new folder and return its name, or its partition subfolders."""
        folder, path = self._new_folder(name)
        rows.write.parquet(path, partitionBy=partition)
        if not partition:
            return [folder]
        entries = filesystem.list_names(self.store.spark, path)
        return [
            f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition}=")
        ]

    def _new_folder(self, name: str) -> tuple[str, str]:
        folder = f"{self.number:010d}-{uuid.uuid4().hex[:8]}"
        return folder, f"{self.store.path}/{name}/{folder}"


def _parse_commit_number(folder: str) -> int:
    return int(folder.partition("-")[0])


def _updated(delta: DataFrame, updates: DataFrame, table: _TableEntry) -> DataFrame:
    """Upsert ``updates`` into ``delta`` by the table's key. Only ``updates`` is shuffled."""
    value_struct = F.struct(*updates.drop(*table.key).columns)
    old_rows = delta.select(*table.key, value_struct.alias("_old"))
    new_rows = updates.select(*table.key, value_struct.alias("_new")).repartition(
        table.n_buckets, *table.key
    )
    joined = old_rows.join(new_rows, table.key, "full").withColumn(
        "_row", F.coalesce("_new", "_old")
    )
    return joined.select(*table.key, "_row.*")

"""Store token ids as Arrow IPC files of fixed-length sequences, for zero-copy random access.

Each file is a stream of record batches with a footer that indexes them. All but the last batch have
the same number of rows, and each row is one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists. The mask is false on padding, which
  only occurs in the last sequence of a file.
- ``doc_ids`` and ``doc_ends`` list the documents that end in the sequence and their exclusive end
  offsets. The end id cannot mark boundaries, since a vocabulary may also use it for ordinary text.

The Parquet table ``manifest`` lists a folder's files in order. Each task attempt writes to a unique
file name and Spark commits only one attempt's manifest row, so a lost executor leaves no partial
file in the dataset.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import valid_utf8_text
from linkrank.llm.encoding import Vocabulary
from linkrank.llm.workers import to_binary_array, iter_text_slices
from linkrank.sources.filesystem import qualify_path

IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = 1024,
    end_id: int = 0,
) -> None:
    """Tokenize all texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    One file is written per range partition. ``folder`` must be on a shared file system that
    PyArrow can write to, and must not already contain a manifest.

    A null or empty text is encoded as just the end id. Null ids sort first, rows with the same id
    are ordered by text hash, and duplicate rows are preserved. Other columns are dropped. Empty
    input gives an empty manifest.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    folder = qualify_path(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], *vocabulary.encoder().encode(batch["text"], end_id))
            for batch in iter_text_slices(batches)
        )
        return _write_file(
            folder, _sequence_batches(encoded, sequence_length, vocabulary.id_type)
        )

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = sorted_texts.mapInArrow(
        write_partition, "file string, n_sequences long, n_tokens long"
    )
    manifest.withColumn("part", F.spark_partition_id()).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file, n_sequences, n_tokens, part, first_sequence, first_token)`` for each file."""
    window = Window.orderBy("part")
    return spark.read.parquet(f"{folder}/manifest").withColumns(
        {
            "first_sequence": F.sum("n_sequences").over(window) - F.col("n_sequences"),
            "first_token": F.sum("n_tokens").over(window) - F.col("n_tokens"),
        }
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document in a folder's token files.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the end
    id, as raw bytes of the files' integer type.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        read_manifest(spark, folder)
        .select("file", "first_token")
        .repartition(n_partitions)
    )
    read_partition = partial(_read_documents, folder=qualify_path(spark, folder))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for one token file. Local files are memory-mapped, never copied."""

    def __init__(self, path: str):
        filesystem, location = _resolve_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        source = (
            pa.memory_map(location)
            if is_local
            else filesystem.open_input_file(location)
        )
        self._reader = pa.ipc.open_file(source)
        self._rows_per_batch = len(self._reader.get_batch(0))
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._rows_per_batch + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row_index = divmod(index, self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _sequence_batches(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    sequence_length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Pack ``(doc_ids, ids, bounds)`` of consecutive documents into batches of sequences."""
    ids_per_batch = max(IDS_PER_BATCH // sequence_length, 1) * sequence_length
    doc_ids = pa.array([], pa.int64())
    ids = np.zeros(0, id_type)
    ends = np.zeros(0, np.int64)
    for new_doc_ids, new_ids, bounds in encoded:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        ends = np.append(ends, len(ids) + bounds[1:])
        ids = np.append(ids, new_ids)
        while len(ids) >= ids_per_batch:
            n_complete = np.searchsorted(ends, ids_per_batch, "right")
            yield _build_sequence_batch(
                doc_ids[:n_complete],
                ids[:ids_per_batch],
                ends[:n_complete],
                sequence_length,
            )
            doc_ids = doc_ids[n_complete:]
            ids = ids[ids_per_batch:]
            ends = ends[n_complete:] - ids_per_batch
    if len(ids):
        yield _build_sequence_batch(doc_ids, ids, ends, sequence_length)


def _build_sequence_batch(
    doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % sequence_length))
    mask = np.arange(len(padded)) < len(ids)
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, sequence_length), "right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), sequence_length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((ends - 1) % sequence_length + 1).astype(np.int32)
            ),
        }
    )


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the batches, if any, to a new file and yield its manifest row."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filename = f"tokens-{uuid.uuid4().hex}.arrow"
    n_sequences = 0
    n_tokens = 0
    filesystem, location = _resolve_filesystem(f"{folder}/{filename}")
    filesystem.create_dir(posixpath.dirname(location))
    with (
        filesystem.open_output_stream(location) as sink,
        pa.ipc.new_file(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].flatten().true_count
    yield pa.record_batch(
        {"file": [filename], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}
    )


def _read_documents(
    files: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in files):
        token_file = TokenFile(f"{folder}/{entry['file']}")
        start, pending_ids = entry["first_token"], []
        for batch in token_file.batches():
            row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            ends = (
                row_indices * token_file.sequence_length
                + batch["doc_ends"].flatten().to_numpy()
            )
            bounds = np.append(0, sum(map(len, pending_ids)) + ends)
            pending_ids.append(batch["input_ids"].flatten().to_numpy())
            if len(ends):
                ids = np.concatenate(pending_ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_ids"].flatten(),
                        "start": start + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds),
                    }
                )
                start = start + bounds[-1]
                pending_ids = [ids[bounds[-1] :]]

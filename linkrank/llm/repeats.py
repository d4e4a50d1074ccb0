"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of the minimum match length. Windows are partitioned into shards by
anchor, so identical windows land in the same shard regardless of their source, and windows with a
unique anchor are skipped. Each shard's suffix array is built by external induced sorting. A window
is repeated if its suffix shares a prefix of at least the window length with an adjacent suffix.

Consecutive windows are shuffled together as one *region*. Identical regions are deduplicated before
they are sharded, and hot anchors (too frequent for one shard) are split using longer anchors.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.anchors import find_stretches
from linkrank.llm.columns import (
    DOC_KEY,
    replace_spans,
    document_key,
    salted_group_join,
    let,
    broadcast_if_small,
    merge_adjacent_spans,
    text_bytes,
    union_spans,
)
from linkrank.llm.disk_queue import ScratchSpace, SpillArray
from linkrank.llm.induced_sort import MAX_LCP, sort_suffixes
from linkrank.llm.workers import flatten_bytes, find_run_starts, iter_text_slices
from linkrank.plans.checkpoints import Saved, materialize, create_scratch_dir
from linkrank.plans.packing import ship_library
from linkrank.sources.filesystem import qualify_path

SPILL_DIR_CONF = "spark.linkrank.spill.dir"

CROWDED_ANCHOR = 128
# Anchors that first occur in the same zone of a document share a shard, which keeps regions long.
ZONE_BYTES = 1 << 14
MAX_REGION_WINDOWS = 1 << 13
# Once a shard reaches this size, the task starts a new one at the next zone boundary.
SHARD_BYTES = 1 << 22

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_REGION_KEY = [*DOC_KEY, "offset"]
_STRETCHES_SCHEMA = "key_id long, key_text long, offset int, start int, end int, anchor long, occurrences int"
_SPANS_SCHEMA = "key_id long, key_text long, start int, end int"


def remove_repeats(
    docs: DataFrame, window: int = 400, spill_dir: str | None = None
) -> DataFrame:
    """Remove repeated substrings and return ``(doc_id, n_bytes, spans, kept)`` for each row.

    Text is processed as UTF-8 bytes. A byte is removed if it is part of a ``window``-byte substring
    that also occurs at another position, in the same document or another. All occurrences are
    removed, and substrings never cross document boundaries. ``spans`` holds the maximal removed
    ranges and ``kept`` the remaining bytes, which may begin or end in the middle of a character.

    Null or empty text yields no kept bytes and no spans. Duplicate rows count as repeats of each
    other, and each produces an output row. Ids may be null or duplicated, other columns are
    dropped, and empty input returns an empty result.

    Tasks spill to ``spill_dir``, falling back to ``spark.linkrank.spill.dir`` and then to a
    subdirectory of ``spark.checkpoint.dir``. It must be a mounted path, because the spill files
    are memory-mapped.
    """
    if not 0 < window <= MAX_LCP:
        raise ValueError(f"window must be from 1 to {MAX_LCP}")
    ship_library(docs.sparkSession)
    texts = docs.select("doc_id", *document_key(), text_bytes().alias("text"))
    repeated_spans = _find_repeated_spans(
        texts, window, _scratch(docs.sparkSession, spill_dir)
    )
    spans_by_doc = repeated_spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    merged_spans = broadcast_if_small(
        spans_by_doc.withColumn("spans", union_spans(F.col("spans"))),
        _estimate_size_bytes("spans"),
    )

    deduped_text = replace_spans(F.col("text"), F.col("spans")).cast("binary")
    return texts.join(merged_spans, DOC_KEY, "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("kept"),
    )


def _scratch(spark: SparkSession, spill_dir: str | None) -> ScratchSpace:
    directory = spill_dir or spark.conf.get(SPILL_DIR_CONF, None)
    directory = re.sub(
        "^file:/*",
        "/",
        directory or qualify_path(spark, create_scratch_dir(spark).path),
    )
    if not directory.startswith("/"):
        raise ValueError(
            f"{directory} is not a mounted path: name one in {SPILL_DIR_CONF}"
        )
    return ScratchSpace(directory)


def _find_repeated_spans(
    texts: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Return byte spans, keyed by document, that together cover all repeated windows."""
    sort_fn = partial(_sort_shards, window=window, scratch=scratch)
    pieces = texts.select(*DOC_KEY, F.lit(0).alias("offset"), "text")
    duplicate_spans, regions_to_sort = [], []
    for anchor_bytes in sorted({max(window // 4, 1), window - window // 12, window}):
        regions = _regions(pieces, window, anchor_bytes)
        duplicate_spans.append(_duplicate_region_spans(regions.rows))
        distinct = regions.rows.groupBy("zone", "text").agg(
            F.min(F.struct(*_REGION_KEY)).alias("first")
        )
        distinct = distinct.select("zone", "first.*", "text")
        regions_to_sort.append(distinct.filter("zone IS NOT NULL"))
        pieces = distinct.filter("zone IS NULL").drop("zone")
        if not regions.metrics["n_crowded"]:
            break
    shards = (
        reduce(DataFrame.union, regions_to_sort)
        .repartition("zone")
        .sortWithinPartitions("zone")
    )
    return reduce(
        DataFrame.union, duplicate_spans, shards.mapInArrow(sort_fn, _SPANS_SCHEMA)
    )


def _regions(pieces: DataFrame, window: int, anchor_bytes: int) -> Saved:
    """Extract the regions with repeated anchors, each tagged with its anchors' ``zone``.

    The zone is null for hot anchors. Each window belongs to at most one region.
    """
    find_fn = partial(find_stretches, window=window, anchor_bytes=anchor_bytes)
    anchor_spans = materialize(pieces.mapInArrow(find_fn, _STRETCHES_SCHEMA))
    zone = F.min(F.xxhash64(*DOC_KEY, F.expr(f"(offset + start) DIV {ZONE_BYTES}")))
    if anchor_bytes < window:
        # A full-window anchor is never hot, because its regions deduplicate to only a few.
        zone = F.when(F.count("*") <= CROWDED_ANCHOR, zone)
    anchor_stats = anchor_spans.rows.groupBy("anchor").agg(
        zone.alias("zone"),
        F.count("*").alias("count"),
        F.sum("occurrences").alias("total"),
    )
    repeated_anchors = materialize(anchor_stats.filter("total > 1"))

    spans_with_zone = salted_group_join(
        anchor_spans.rows, repeated_anchors.rows.drop("total"), "anchor"
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end", "zone")))
    runs = merge_adjacent_spans(
        sorted_spans,
        lambda a, b: (a["end"] == b["start"])
        & (a["zone"] == b["zone"]).eqNullSafe(True),
    )
    runs_by_piece = broadcast_if_small(
        spans_with_zone.groupBy(*_REGION_KEY).agg(runs.alias("runs")),
        _estimate_size_bytes("runs"),
    )
    anchor_spans.discard()
    repeated_anchors.discard()

    region_arrays = let(
        F.col("text"),
        lambda text: F.transform(
            "runs", lambda run: _split_into_regions(text, run, window, anchor_bytes)
        ),
    )
    regions = pieces.join(runs_by_piece, _REGION_KEY).select(
        *DOC_KEY, F.inline(F.flatten(region_arrays))
    )
    return materialize(
        regions.withColumns(
            {"digest": F.unhex(F.sha2("text", 256)), "length": F.length("text")}
        ),
        n_crowded=F.count_if(F.col("zone").isNull()),
    )


def _split_into_regions(
    text: Column, run: Column, window: int, anchor_bytes: int
) -> Column:
    """Split a run of windows into regions of bounded length.

    A hot anchor's run extends beyond one occurrence of that anchor only in periodic text. Splitting
    it at that length produces regions that deduplicate to only a few.
    """
    step = F.when(run["zone"].isNull(), window - anchor_bytes + 1).otherwise(
        MAX_REGION_WINDOWS
    )

    def make_region(start: Column) -> Column:
        n_windows = F.least(run["end"] - start, step)
        return F.struct(
            (F.col("offset") + start).alias("offset"),
            run["zone"].alias("zone"),
            F.substring(text, start + 1, n_windows + window - 1).alias("text"),
        )

    return F.transform(F.sequence(run["start"], run["end"] - 1, step), make_region)


def _duplicate_region_spans(regions: DataFrame) -> DataFrame:
    """Return the spans of regions with an exact duplicate, since all their windows are repeated."""
    duplicate_digests = regions.groupBy("digest").count().filter("count > 1")
    spans = regions.selectExpr(
        "digest", *DOC_KEY, "offset AS start", "offset + length AS end"
    )
    return salted_group_join(spans, duplicate_digests, "digest").drop("digest")


def _estimate_size_bytes(column_name: str) -> Column:
    return 40 * F.size(column_name)


def _sort_shards(
    batches: Iterator[pa.RecordBatch], window: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Group regions into shards and yield each shard's repeats. Input must be sorted by zone."""
    shard, last_zone = _Shard(scratch), None
    for regions in iter_text_slices(batches):
        zones = regions["zone"].to_numpy()
        n_same_zone = np.count_nonzero(zones == last_zone)
        if shard.n_bytes >= SHARD_BYTES and n_same_zone < len(regions):
            shard.add(regions[:n_same_zone])
            yield from shard.repeats(window)
            shard = _Shard(scratch)
            regions = regions[n_same_zone:]
        shard.add(regions)
        last_zone = zones[-1]
    yield from shard.repeats(window)


class _Shard:
    """A disk-backed concatenation of regions, each terminated by a separator."""

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._text = SpillArray(scratch, np.uint16)
        self._regions = {
            name: SpillArray(scratch, np.int64) for name in (*DOC_KEY, "end", "shift")
        }

    @property
    def n_bytes(self) -> int:
        return self._text.length

    def add(self, regions: pa.RecordBatch) -> None:
        data, offsets = flatten_bytes(regions["text"])
        starts = self.n_bytes + offsets + np.arange(len(offsets))
        self._text.append(
            np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        )
        self._regions["end"].append(starts[1:] - 1)
        self._regions["shift"].append(regions["offset"].to_numpy() - starts[:-1])
        for name in DOC_KEY:
            self._regions[name].append(regions[name].to_numpy())

    def repeats(self, window: int) -> Iterator[pa.RecordBatch]:
        """Yield the spans covered by repeated windows, as document-relative offsets."""
        self._text.append([_END])
        text = self._text.finish()
        regions = {
            name: spill_array.finish() for name, spill_array in self._regions.items()
        }

        is_repeated = self._scratch.array(len(text), bool)
        prev_suffix = 0
        for suffixes, lcp in sort_suffixes(text, window, self._scratch):
            is_repeated[suffixes[lcp == window]] = True
            is_repeated[np.append(prev_suffix, suffixes[:-1])[lcp == window]] = True
            prev_suffix = suffixes[-1]

        for low, high in self._scratch.blocks(len(text)):
            positions = low + np.flatnonzero(is_repeated[low:high])
            region_idx = np.searchsorted(regions["end"], positions)
            in_bounds = positions + window <= regions["end"][region_idx]
            positions, region_idx = positions[in_bounds], region_idx[in_bounds]
            run_starts = find_run_starts(positions - np.arange(len(positions)))
            region_idx, n_windows = region_idx[run_starts], np.diff(
                run_starts, append=len(positions)
            )
            start = positions[run_starts] + regions["shift"][region_idx]
            end = start + n_windows + window - 1
            yield pa.record_batch(
                {name: regions[name][region_idx] for name in DOC_KEY}
                | {"start": start.astype(np.int32), "end": end.astype(np.int32)}
            )

"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A suffix array over the whole corpus does not fit on one machine, so it is sharded. Each suffix is
partitioned by its *minimizer*, the smallest n-gram hash within its first ``min_bytes``. Suffixes
that share this prefix have the same minimizer and land in the same shard. Adjacent suffixes usually
share a minimizer and are shuffled together as one text *segment*. A suffix with a unique minimizer
cannot be a duplicate, so it is filtered out before the shuffle.

Each shard is sorted by bucket-pointer refinement (Schürmann and Stoye, 2007) to a depth of
``min_bytes``. The earliest suffix in each final bucket is kept and the rest are duplicates. Matches
are determined by comparing bytes; hashes are only used for partitioning.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.llm.arrays import (
    change_mask,
    merge_spans,
    counts_to_offsets,
    find_segment_indices,
    ranges,
    rolling_hashes,
    runs,
    find_true_runs,
    rolling_min,
)
from shelfcast.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    TextBlock,
    to_block_positions,
    sliding_uint64,
    map_blocks,
    map_groups,
    to_span_lists,
)
from shelfcast.llm.corpus import Corpus, Materializer, working_tables
from shelfcast.operators.sizing import get_shuffle_partitions
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import materialize

_INITIAL_DEPTH = 8
_SUFFIXES_PER_SEGMENT = 256
_SHARD_BYTES = BLOCK_BYTES // 2

# Hashing uses eight bytes per byte of text, so use a smaller block to stay within the CPU cache.
_HASHED_BYTES = BLOCK_BYTES // 16

_SEGMENTS_SCHEMA = (
    "minimizer long, row_key long, start int, suffixes int, self_similar boolean"
)
_FIRST_OCCURRENCES_SCHEMA = "row_key long, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, "
    "kept binary"
)


@dataclass(frozen=True)
class ByteDedupConfig:
    """Settings for removing duplicate substrings of at least ``min_bytes``.

    ``gram_bytes`` and ``crowd`` affect performance only. A minimizer with more than ``crowd``
    segments is treated as a hot key, too frequent for a single shard.
    """

    min_bytes: int = 100
    gram_bytes: int = 40
    crowd: int = 10_000

    def __post_init__(self) -> None:
        if not 0 < self.gram_bytes <= self.min_bytes:
            raise ValueError("a gram needs a byte or more, and no more than a repeat")


DEFAULT_BYTE_DEDUP_CONFIG = ByteDedupConfig()


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return each suffix's bucket start index in the suffix array sorted to ``depth`` bytes.

    Suffixes are initially bucketed by their leading q-gram. A bucket whose suffixes share a d-byte
    prefix is then sorted by the bucket pointers at offset d. Those pointers are already refined to
    d bytes, so each pass doubles the depth. Singleton buckets need no further sorting.
    Pointers are undefined for suffixes shorter than ``depth``.
    """
    sorted_depth = min(_INITIAL_DEPTH, depth)
    keys = sliding_uint64(data, ">") >> 8 * (_INITIAL_DEPTH - sorted_depth)
    pointers = np.arange(len(data) + depth)
    suffixes = np.arange(len(data))
    slots = np.arange(len(data))
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = change_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
        unresolved = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if sorted_depth == depth or not len(unresolved):
            return pointers[: len(data)]
        suffixes = suffixes[unresolved]
        slots = slots[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * len(pointers) + pointers[suffixes + offset]
        sorted_depth += offset


def _segment_by_minimizer(repeats: ByteDedupConfig, rows: pa.RecordBatch) -> Columns:
    """Group consecutive suffixes of at least ``min_bytes`` into segments that share a minimizer.

    A segment can contain duplicate suffixes only if it is ``self_similar``, meaning that the
    minimizer's n-gram enters the sliding window again within the segment.
    """
    block = TextBlock.of(rows["text"])
    window = repeats.min_bytes - repeats.gram_bytes + 1
    padded = np.frombuffer(block.data + bytes(repeats.min_bytes), np.uint8)
    gram_hashes = rolling_hashes(padded, repeats.gram_bytes)
    minimizers = rolling_min(gram_hashes, window)
    short_suffix_starts = np.maximum(
        block.offsets[1:] - repeats.min_bytes + 1, block.offsets[:-1]
    )

    is_run_start = change_mask(minimizers)
    is_run_start[block.offsets] = is_run_start[short_suffix_starts] = True
    starts, counts = runs(is_run_start[:-1])
    has_min_length = (
        starts < short_suffix_starts[find_segment_indices(block.offsets, starts)]
    )
    starts = starts[has_min_length]
    counts = counts[has_min_length]

    num_segments = -(-counts // _SUFFIXES_PER_SEGMENT)
    offsets_in_run = (
        ranges(np.zeros_like(num_segments), num_segments) * _SUFFIXES_PER_SEGMENT
    )
    starts = np.repeat(starts, num_segments) + offsets_in_run
    counts = np.minimum(
        np.repeat(counts, num_segments) - offsets_in_run, _SUFFIXES_PER_SEGMENT
    )
    entries = np.flatnonzero(gram_hashes[window - 1 :] == minimizers)
    num_reentries = np.searchsorted(entries, starts + counts) - np.searchsorted(
        entries, starts + 1
    )
    row_indices = find_segment_indices(block.offsets, starts)
    return {
        "minimizer": minimizers[starts].view(np.int64),
        "row_key": rows["row_key"].to_numpy()[row_indices],
        "start": starts - block.offsets[row_indices],
        "suffixes": counts,
        "self_similar": num_reentries > 0,
    }


def _find_candidate_segments(
    texts: DataFrame, repeats: ByteDedupConfig, store: Materializer
) -> DataFrame:
    """Collect ``segments`` with a non-unique minimizer per document, omitting documents with none."""
    segments = store(
        map_blocks(
            texts,
            partial(_segment_by_minimizer, repeats),
            _SEGMENTS_SCHEMA,
            _HASHED_BYTES,
        )
    )
    duplicate_minimizers = store(
        segments.groupBy("minimizer")
        .agg(*aliased_exprs(occurrences="sum(if(self_similar, 2, 1))"))
        .filter("occurrences > 1")
    )
    segment_expr = (
        f"struct(minimizer, start, suffixes, occurrences > {repeats.crowd} AS crowded)"
    )
    candidates = lookup_join(segments, duplicate_minimizers, ["minimizer"], "inner")
    return candidates.groupBy("row_key").agg(
        *aliased_exprs(segments=f"collect_list({segment_expr})")
    )


def _first_occurrences_in_shard(min_bytes: int, shard: pa.Table) -> Columns:
    """Return runs of suffixes that occur first in their bucket, sorting only distinct segments."""
    shard = shard.sort_by([("row_key", "ascending"), ("start", "ascending")])
    encoded_texts = shard["text"].combine_chunks().dictionary_encode()
    shard = shard.take(
        np.unique(encoded_texts.indices.to_numpy(), return_index=True)[1]
    )
    block = TextBlock.of(encoded_texts.dictionary)
    counts = np.diff(block.offsets) - min_bytes + 1
    suffixes = ranges(block.offsets[:-1], counts)
    buckets = bucket_pointers(block.data, min_bytes)[suffixes]
    earliest = np.full(len(block.data), len(block.data))
    np.minimum.at(earliest, buckets, suffixes)

    offsets = counts_to_offsets(counts)
    starts, ends = find_true_runs(earliest[buckets] == suffixes, offsets)
    segment_indices = find_segment_indices(offsets, starts)
    shift = shard["start"].to_numpy()[segment_indices] - offsets[segment_indices]
    row_keys = shard["row_key"].to_numpy()[segment_indices]
    return {"row_key": row_keys, "start": starts + shift, "end": ends + shift}


def _first_occurrences_for_hot_keys(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find first occurrences for minimizers that are too frequent for a single task.

    Equivalent to ``_first_occurrences_in_shard``, but resolves buckets in one aggregation on the
    full ``min_bytes`` prefix. This spreads them across tasks and combines duplicates map-side.
    """
    distinct_segments = segments.groupBy("text").agg(
        *aliased_exprs(place="min(struct(row_key, start))")
    )
    suffixes = distinct_segments.select(
        "*", *aliased_exprs(skip=f"explode(sequence(0, length(text) - {min_bytes}))")
    )
    first_occurrences = suffixes.groupBy(
        F.expr(f"substring(text, skip + 1, {min_bytes})")
    ).agg(
        *aliased_exprs(place="min(struct(place.row_key, place.start + skip AS start))")
    )
    return first_occurrences.select(
        "place.row_key", "place.start", *aliased_exprs(end="place.start + 1")
    )


def _find_first_occurrences(
    texts: DataFrame, candidates: DataFrame, repeats: ByteDedupConfig
) -> DataFrame:
    """Return runs of candidate suffixes whose ``min_bytes`` prefix has no earlier occurrence."""
    length_expr = f"suffixes + {repeats.min_bytes - 1}"
    total_bytes = (
        candidates.select(F.inline("segments"))
        .agg(F.expr(f"sum({length_expr})"))
        .first()[0]
        or 0
    )
    num_shards = max(
        total_bytes // _SHARD_BYTES, 3 * get_shuffle_partitions(texts.sparkSession)
    )
    contents = texts.select("row_key", F.col("text").cast("binary").alias("content"))
    segments = derive(
        contents.join(candidates, "row_key").select(
            "row_key", "content", F.inline("segments")
        ),
        text=f"substring(content, start + 1, {length_expr})",
    )
    sharded = segments.filter("NOT crowded").select(
        "row_key",
        "start",
        "text",
        *aliased_exprs(shard=f"pmod(minimizer, {num_shards})"),
    )
    shard_results = map_groups(
        sharded,
        "shard",
        partial(_first_occurrences_in_shard, repeats.min_bytes),
        _FIRST_OCCURRENCES_SCHEMA,
    )
    return shard_results.unionByName(
        _first_occurrences_for_hot_keys(segments.filter("crowded"), repeats.min_bytes)
    )


def _remove_byte_spans(min_bytes: int, rows: pa.RecordBatch) -> Columns:
    """Remove the ``min_bytes`` prefix of each candidate suffix that is not a first occurrence."""
    block = TextBlock.of(rows["text"])
    starts, ends = (
        np.sort(to_block_positions(rows[column], block.offsets))
        for column in ("ons", "offs")
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + min_bytes - 1
    starts, ends = merge_spans(starts, ends, block.offsets)
    deduplicated = block.without(starts, ends)
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(block.offsets),
        "n_removed": np.diff(block.offsets - deduplicated.offsets),
        "spans": to_span_lists(starts, ends, block.offsets),
        "kept": deduplicated.to_arrow(),
    }


def remove_repeated_bytes(
    documents: DataFrame, repeats: ByteDedupConfig = DEFAULT_BYTE_DEDUP_CONFIG
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset, and may overlap. Returns one row per
    document with its UTF-8 size ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (end
    exclusive) and the ``kept`` bytes. ``kept`` is binary because a span may split a character.

    Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full. Null ids sort last and ties are broken by text, so one copy of a duplicate
    row keeps its text. Other columns are ignored, and empty input produces empty output.
    """
    texts = Corpus.of(documents).texts
    spark = documents.sparkSession
    with working_tables(spark, "suffixes") as store:
        with working_tables(spark, "segments") as store_segments:
            candidates = store(_find_candidate_segments(texts, repeats, store_segments))
        first_occurrences = store(_find_first_occurrences(texts, candidates, repeats))
        # A duplicate span starts where a candidate run starts or a run of first occurrences ends.
        boundaries = (
            candidates.select("row_key", F.inline("segments"))
            .select("row_key", *aliased_exprs(on="start", off="start + suffixes"))
            .unionByName(
                first_occurrences.select(
                    "row_key", *aliased_exprs(on="end", off="start")
                )
            )
            .groupBy("row_key")
            .agg(F.collect_list("on").alias("ons"), F.collect_list("off").alias("offs"))
        )
        boundaries = materialize(boundaries, "repeats")
    texts_with_boundaries = texts.join(boundaries, "row_key", "left")
    return map_blocks(
        texts_with_boundaries,
        partial(_remove_byte_spans, repeats.min_bytes),
        _RESULT_SCHEMA,
    )

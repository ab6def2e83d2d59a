"""Compute each document's word shingles and their exact document frequencies.

One row per shingle would be several times larger than the text, so shingles are shuffled as arrays
of hashes. Three optimizations reduce the output:

- A shingle found in only one document cannot match, so it only contributes to the set size.
- Shingles found in exactly the same documents are interchangeable. They are collapsed into one
  *run*, identified by its smallest shingle and weighted by its shingle count.
- Within a text block, the documents containing a shingle form its posting list (``circle`` in the
  schemas). Each block emits a shingle once for the whole posting list, so very common shingles do
  not cause task skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    change_mask,
    mix64,
    counts_to_offsets,
    ranges,
    rolling_hashes,
    runs,
)
from shelfcast.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    TextBlock,
    Words,
    flatten_list_array,
    to_list_array,
    map_blocks,
    map_groups,
    to_struct_array,
)
from shelfcast.llm.corpus import Corpus, Materializer
from shelfcast.operators.sizing import get_shuffle_partitions

# Bytes of text whose shingles a task counts at a time.
_BUCKET_BYTES = 4 * BLOCK_BYTES

# Parquet is read in batches of thousands of rows, so each stored row must stay small.
_ENTRIES_PER_ROW = 64

_MEMBERS_FIELD = (
    "members array<struct<block long, circle long, row_key long, size long>>"
)
_BLOCK_INDEX_SCHEMA = (
    "bucket long, block long, shingles array<long>, circles array<int>, holders array<int>, "
    + _MEMBERS_FIELD
)
_COUNTS_SCHEMA = (
    "shares array<struct<block long, circle long, run long, frequency long, shingle long, "
    f"weight long>>, {_MEMBERS_FIELD}"
)


def _distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle hash) pairs. A text under ``width`` is one shingle."""
    hashes = words.hashes()
    counts = words.counts
    starts = words.window_starts(width)
    short_docs = np.flatnonzero((counts > 0) & (counts < width))
    doc_idx = np.concatenate([words.owners()[starts], short_docs])
    parts = [rolling_hashes(hashes, width)[starts]]
    for start, count in zip(
        words.offsets[short_docs].tolist(), counts[short_docs].tolist()
    ):
        parts.append(rolling_hashes(hashes[start : start + count], count))
    shingles = np.concatenate(parts)
    pair_hashes = shingles + mix64(doc_idx)
    order = np.argsort(pair_hashes)
    distinct_idx = order[change_mask(pair_hashes[order])]
    return doc_idx[distinct_idx], shingles[distinct_idx]


def _index_block(width: int, buckets: int, rows: pa.RecordBatch) -> Columns:
    """Index a block's shingles as one row per hash bucket. One row also holds the posting lists."""
    keys = rows["row_key"].to_numpy()
    doc_idx, shingles = _distinct_shingles(
        TextBlock.of(rows["text"]).lower().words(), width
    )
    sizes = np.bincount(doc_idx, minlength=len(keys))
    order = np.argsort(shingles)
    doc_idx = doc_idx[order]
    shingles = shingles[order]
    first_idx, doc_counts = runs(change_mask(shingles))
    shingles = shingles[first_idx]

    posting_hashes, posting_ids = np.unique(
        np.add.reduceat(mix64(doc_idx + 1), first_idx), return_inverse=True
    )
    representatives = np.empty(len(posting_hashes), np.int64)
    representatives[posting_ids] = np.arange(len(posting_ids))
    member_idx = doc_idx[
        ranges(first_idx[representatives], doc_counts[representatives])
    ]
    members = to_struct_array(
        block=np.full(len(member_idx), keys[0]),
        circle=np.repeat(np.arange(len(posting_hashes)), doc_counts[representatives]),
        row_key=keys[member_idx],
        size=sizes[member_idx],
    )

    bucket_ids = ((shingles >> 32) * buckets >> 32).astype(np.int64)
    starts, counts = runs(change_mask(bucket_ids))
    offsets = counts_to_offsets(counts)
    has_members = np.arange(len(starts)) == mix64(keys[:1]) % max(len(starts), 1)
    return {
        "bucket": bucket_ids[starts],
        "block": np.full(len(starts), keys[0]),
        "shingles": to_list_array(offsets, shingles.view(np.int64)),
        "circles": to_list_array(offsets, posting_ids.astype(np.int32)),
        "holders": to_list_array(offsets, doc_counts.astype(np.int32)),
        "members": to_list_array(
            counts_to_offsets(has_members * len(members)), members
        ),
    }


def _count_bucket_shingles(reports: pa.Table) -> Columns:
    """Aggregate a bucket's shared shingles by posting list and run, passing ``members`` through."""
    shingles, counts = flatten_list_array(reports["shingles"])
    order = np.argsort(shingles)
    first_idx, entry_counts = runs(change_mask(shingles[order]))
    doc_freq = np.add.reduceat(
        flatten_list_array(reports["holders"])[0][order], first_idx, dtype=np.int64
    )
    is_shared = doc_freq > 1
    order = order[np.repeat(is_shared, entry_counts)]
    entry_counts = entry_counts[is_shared]

    blocks = np.repeat(reports["block"].to_numpy(), counts)[order]
    posting_ids = flatten_list_array(reports["circles"])[0][order]
    posting_hashes = mix64(mix64(blocks) + posting_ids.astype(np.uint64) + 1)
    run_ids = np.repeat(
        np.add.reduceat(posting_hashes, counts_to_offsets(entry_counts)[:-1]),
        entry_counts,
    )
    group_keys = posting_hashes + mix64(run_ids)
    group_order = np.argsort(group_keys)
    starts, weights = runs(change_mask(group_keys[group_order]))
    representatives = group_order[starts]
    run_weights = to_struct_array(
        block=blocks[representatives],
        circle=posting_ids[representatives],
        run=run_ids[representatives].view(np.int64),
        frequency=np.repeat(doc_freq[is_shared], entry_counts)[representatives],
        shingle=np.minimum.reduceat(shingles[order][group_order], starts),
        weight=weights,
    )
    members = reports["members"].combine_chunks().flatten()
    offsets = np.arange(
        0, max(len(run_weights), len(members)) + _ENTRIES_PER_ROW, _ENTRIES_PER_ROW
    )
    return {
        "shares": to_list_array(np.minimum(offsets, len(run_weights)), run_weights),
        "members": to_list_array(np.minimum(offsets, len(members)), members),
    }


def find_shared_shingles(
    corpus: Corpus, width: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the ``size`` of each non-empty shingle set, and the runs it shares with other sets.

    Each run row has ``row_key``, ``size``, ``frequency``, ``shingle`` and ``weight``.
    """
    texts = corpus.texts.select("row_key", "text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(text_bytes // _BUCKET_BYTES, 3 * get_shuffle_partitions(corpus.spark))
    # Sort so that a retried task produces the same blocks regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("row_key")
    block_index = map_blocks(
        sorted_texts,
        partial(_index_block, width, buckets),
        _BLOCK_INDEX_SCHEMA,
        _BUCKET_BYTES,
    )
    bucket_counts = store(
        map_groups(block_index, "bucket", _count_bucket_shingles, _COUNTS_SCHEMA)
    )

    members = bucket_counts.select(F.inline("members"))
    run_weights = store(
        bucket_counts.select(F.inline("shares"))
        .groupBy("block", "circle", "run", "frequency")
        .agg(F.min("shingle").alias("shingle"), F.sum("weight").alias("weight"))
    )
    shared_runs = members.join(run_weights, ["block", "circle"]).drop(
        "block", "circle", "run"
    )
    return members.select("row_key", "size").distinct(), shared_runs

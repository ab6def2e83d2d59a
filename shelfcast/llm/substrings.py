"""Remove repeated passages using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one *anchor* from every window of
``min_words`` words based only on the window's content, so identical windows have identical anchors.
A repeated anchor is a *seed*. Each seed is extended in both directions by comparing the two texts
word by word, and a match of at least ``min_words`` is a repeat.

To avoid all-pairs comparison, each occurrence of an anchor is compared with one partner: the
previous occurrence in the same text, or else the first in the corpus. Two occurrences may still
share a longer match with each other than with their partners. To keep the result exact, unmatched
windows around anchors with three or more occurrences are also checked against each other.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.llm.arrays import (
    change_mask,
    merge_spans,
    counts_to_offsets,
    find_segment_indices,
    ranges,
    rolling_hashes,
    find_true_runs,
    rolling_min,
)
from shelfcast.llm.blocks import (
    Columns,
    TextBlock,
    to_block_positions,
    to_list_array,
    map_blocks,
    to_span_lists,
    to_struct_array,
)
from shelfcast.llm.corpus import Corpus, Materializer, working_tables
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import materialize

_ANCHORS_SCHEMA = "anchor long, row_key long, position int, cut_start int, cut_end int"
_EXTENSIONS_SCHEMA = (
    "row_key long, repeats array<struct<row_key long, start long, end long>>, "
    "unmatched array<struct<head long, whole long, start long>>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, "
    "text string"
)


@dataclass(frozen=True)
class Repeats:
    """Settings for repeats of at least ``min_words``. ``anchor_words`` only affects performance."""

    min_words: int = 35
    anchor_words: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError(
                "an anchor needs a word or more, and no more than a repeat"
            )

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend past either side of its anchor."""
        return self.min_words - self.anchor_words


DEFAULT_REPEATS = Repeats()


def _winnow(repeats: Repeats, rows: pa.RecordBatch) -> Columns:
    """Select each window's minimum-hash anchor (leftmost on ties) and its context byte range."""
    block = TextBlock.of(rows["text"])
    words = block.words()
    ngram_hashes = rolling_hashes(words.hashes(), repeats.anchor_words)
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    min_keys = rolling_min(sort_keys, repeats.reach + 1)[
        words.window_starts(repeats.min_words)
    ]
    anchor_idx = (min_keys[change_mask(min_keys)] & 0xFFFFFFFF).astype(np.int64)
    doc_idx = find_segment_indices(words.offsets, anchor_idx)
    first_word = np.maximum(anchor_idx - repeats.reach, words.offsets[doc_idx])
    last_word = (
        np.minimum(anchor_idx + repeats.min_words, words.offsets[doc_idx + 1]) - 1
    )
    return {
        "anchor": ngram_hashes[anchor_idx].view(np.int64),
        "row_key": rows["row_key"].to_numpy()[doc_idx],
        "position": anchor_idx - words.offsets[doc_idx],
        "cut_start": words.starts[first_word] - block.offsets[doc_idx],
        "cut_end": words.ends[last_word] - block.offsets[doc_idx],
    }


def _find_seeds(anchors: DataFrame, store: Materializer) -> DataFrame:
    """Pair occurrences of repeated anchors with a ``partner`` (null for the first occurrence)."""
    location = F.struct("row_key", "position", "cut_start", "cut_end")
    repeated_anchors = store(
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("occurrences"), F.min(location).alias("earliest"))
        .filter("occurrences > 1")
    )
    seeds = lookup_join(anchors, repeated_anchors, ["anchor"], "inner").repartition(
        "row_key"
    )
    previous = F.lag(location).over(
        Window.partitionBy("row_key", "anchor").orderBy("position")
    )
    partner = F.coalesce(
        previous, F.when(F.col("earliest") != location, F.col("earliest"))
    )
    return seeds.withColumn("partner", partner).filter(
        "partner IS NOT NULL OR occurrences > 2"
    )


def _chain_seeds(seeds: DataFrame, repeats: Repeats) -> DataFrame:
    """Chain nearby seeds with the same partner and shift so a long duplicate is compared once."""
    diagonal_keys = ["row_key", "partner_key", "shift"]
    diagonal_window = Window.partitionBy(*diagonal_keys).orderBy("position")
    gap = F.col("position") - F.lag("position").over(diagonal_window)
    return (
        derive(
            seeds, partner_key="partner.row_key", shift="partner.position - position"
        )
        .withColumn("breaks", gap > repeats.min_words + repeats.reach)
        .withColumn("chain", F.count_if("breaks").over(diagonal_window))
        .groupBy(*diagonal_keys, "chain")
        .agg(
            *aliased_exprs(
                crowded="max(occurrences) > 2",
                first_word=f"greatest(min(position) - {repeats.reach}, 0)",
                cut_start="min(cut_start)",
                cut_end="max(cut_end)",
                partner_word=f"greatest(min(partner.position) - {repeats.reach}, 0)",
                partner_start="zeroifnull(min(partner.cut_start))",
                partner_end="zeroifnull(max(partner.cut_end))",
            )
        )
        .transform(
            derive, partner_key="nvl(partner_key, row_key)", shift="zeroifnull(shift)"
        )
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` and ``partner_text`` excerpts covered by each chain."""
    contents = texts.select("row_key", F.col("text").cast("binary").alias("content"))
    with_partner = derive(
        lookup_join(
            chains, contents.toDF("partner_key", "content"), ["partner_key"], "inner"
        ),
        partner_text="substring(content, partner_start + 1, partner_end - partner_start)",
    )
    excerpts = derive(
        with_partner.drop("content").join(contents, "row_key"),
        text="substring(content, cut_start + 1, cut_end - cut_start)",
    )
    return excerpts.drop(
        "content", "cut_start", "cut_end", "partner_start", "partner_end"
    )


def _extend_chains(repeats: Repeats, chains: pa.RecordBatch) -> Columns:
    """Return each chain's maximal repeats in both texts, along with its unmatched windows."""
    source, partner = (
        TextBlock.of(chains[name]).words() for name in ("text", "partner_text")
    )
    first_word, partner_word, shift, keys, partner_keys = (
        chains[name].to_numpy()
        for name in ("first_word", "partner_word", "shift", "row_key", "partner_key")
    )
    hashes = source.hashes()
    chain_idx = source.owners()
    position = ranges(first_word, source.counts)
    partner_pos = position + (shift - partner_word)[chain_idx]
    aligned_idx = np.flatnonzero(
        (partner_pos >= 0) & (partner_pos < partner.counts[chain_idx])
    )
    is_match = np.zeros(len(hashes), bool)
    is_match[aligned_idx] = (
        hashes[aligned_idx]
        == partner.hashes()[(partner_pos + partner.offsets[chain_idx])[aligned_idx]]
    )
    starts, ends = find_true_runs(is_match, source.offsets)
    is_repeat = ends - starts >= repeats.min_words
    starts, lengths = starts[is_repeat], (ends - starts)[is_repeat]

    match_chains = chain_idx[starts]
    span_starts = np.column_stack(
        [position[starts], position[starts] + shift[match_chains]]
    ).ravel()
    repeat_spans = to_struct_array(
        row_key=np.column_stack(
            [keys[match_chains], partner_keys[match_chains]]
        ).ravel(),
        start=span_starts,
        end=span_starts + np.repeat(lengths, 2),
    )

    is_unmatched = np.zeros(len(hashes), bool)
    is_unmatched[source.window_starts(repeats.min_words)] = True
    is_unmatched[ranges(starts, lengths - repeats.min_words + 1)] = False
    unmatched_idx = np.flatnonzero(
        is_unmatched & chains["crowded"].to_numpy(zero_copy_only=False)[chain_idx]
    )
    unmatched = to_struct_array(
        head=rolling_hashes(hashes, repeats.anchor_words)[unmatched_idx].view(np.int64),
        whole=rolling_hashes(hashes, repeats.min_words)[unmatched_idx].view(np.int64),
        start=position[unmatched_idx],
    )
    return {
        "row_key": keys,
        "repeats": to_list_array(
            2 * np.searchsorted(starts, source.offsets), repeat_spans
        ),
        "unmatched": to_list_array(
            np.searchsorted(unmatched_idx, source.offsets), unmatched
        ),
    }


def _find_unmatched_repeats(
    extensions: DataFrame, repeats: Repeats, store: Materializer
) -> DataFrame:
    """Find unmatched windows seen at multiple locations. Overlapping chains may emit duplicates."""
    hash_keys = ["head", "whole"]
    windows = extensions.select("row_key", F.inline("unmatched"))
    has_multiple_locations = "min(row_key) != max(row_key) OR min(start) != max(start)"
    repeated_hashes = (
        windows.groupBy(*hash_keys)
        .agg(*aliased_exprs(recurs=has_multiple_locations))
        .filter("recurs")
    )
    matches = lookup_join(windows, store(repeated_hashes), hash_keys, "left_semi")
    return matches.select(
        "row_key", "start", *aliased_exprs(end=f"start + {repeats.min_words}")
    )


def _remove_word_spans(rows: pa.RecordBatch) -> Columns:
    """Remove the words in the repeated spans, along with their trailing whitespace."""
    block = TextBlock.of(rows["text"])
    words = block.words()
    starts, ends = (
        to_block_positions(rows[name], words.offsets) for name in ("starts", "ends")
    )
    starts, ends = merge_spans(starts, ends, words.offsets)
    doc_idx = find_segment_indices(words.offsets, starts)
    byte_ends = np.minimum(
        np.append(words.starts, len(block.data))[ends], block.offsets[doc_idx + 1]
    )
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(
            counts_to_offsets(ends - starts)[np.searchsorted(starts, words.offsets)]
        ),
        "spans": to_span_lists(starts, ends, words.offsets),
        "text": block.without(words.starts[starts], byte_ends)
        .to_arrow()
        .view(pa.large_string()),
    }


def remove_repeated_passages(
    documents: DataFrame, repeats: Repeats = DEFAULT_REPEATS
) -> DataFrame:
    """Remove every occurrence of each repeated passage of at least ``min_words`` words.

    For each document, return ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based,
    end-exclusive word indices) and the remaining ``text``. Words are compared by 64-bit hash
    without normalization, and whitespace between them is ignored. Repeats within one text count.

    Null text is treated as empty. Texts shorter than ``min_words`` are unchanged, and long texts
    are searched in full. Duplicate rows count as repeats of each other, rows with null ids are
    processed normally, other columns are ignored, and empty input produces empty output.
    """
    texts = Corpus.of(documents).texts
    with working_tables(documents.sparkSession, "passages") as store:
        anchors = store(map_blocks(texts, partial(_winnow, repeats), _ANCHORS_SCHEMA))
        chains = store(_chain_seeds(_find_seeds(anchors, store), repeats))
        excerpts = _with_excerpts(chains, texts)
        extensions = store(
            map_blocks(excerpts, partial(_extend_chains, repeats), _EXTENSIONS_SCHEMA)
        )
        spans = (
            extensions.select(F.inline("repeats"))
            .unionByName(_find_unmatched_repeats(extensions, repeats, store))
            .groupBy("row_key", "start")
            .agg(F.max("end").alias("end"))
            .groupBy("row_key")
            .agg(
                F.collect_list("start").alias("starts"),
                F.collect_list("end").alias("ends"),
            )
        )
        spans = materialize(spans, "repeats")
    return map_blocks(
        texts.join(spans, "row_key", "left"), _remove_word_spans, _RESULT_SCHEMA
    )

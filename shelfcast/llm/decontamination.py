"""Detect benchmark contamination in training text with greedy string tiling (Wise, 1993).

A *tile* is a run of words shared by a document and a benchmark item. Tiles are matched longest
first and never overlap on either side. Their order doesn't matter, so an item is detected even if
its sentences were reordered or interleaved with other text. A document is contaminated when its
tile coverage of any item reaches the threshold.

Tiling every pair is too expensive. A *seed* is an n-gram of the minimum tile length, and only pairs
whose shared seeds could reach the threshold are tiled. A bounded-size bitmap filter of the
benchmark's seeds prunes nearly all of the corpus before the seed join.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.llm.arrays import merge_spans, counts_to_offsets, ranges, rolling_hashes
from shelfcast.llm.blocks import Columns, TextBlock, Words, to_list_array, map_blocks
from shelfcast.llm.corpus import Corpus, Materializer, working_tables
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import materialize

_LETTER_BYTES = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 28

_ITEMS_SCHEMA = "item_key long, words array<long>, seeds array<long>"
_EXCERPTS_SCHEMA = (
    "row_key long, excerpt array<long>, positions array<long>, seeds array<long>"
)
_TILE_FIELDS = ("item_start", "start", "length")


@dataclass(frozen=True)
class TilingConfig:
    """Tiling thresholds: tiles of at least ``min_words`` must cover ``percent`` of an item's words.

    A seed that occurs in more than ``stock_phrase_items`` items is excluded from the join whenever
    that cannot drop a match. This only affects performance, not the result.
    """

    min_words: int = 4
    percent: int = 60
    stock_phrase_items: int = 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "tiles need a word or more, and a percentage from 1 to 100"
            )

    def reached(self, covered: str) -> str:
        """Return a SQL predicate for whether ``covered`` out of ``n_words`` meets the threshold."""
        return f"100 * ({covered}) >= {self.percent} * n_words"


DEFAULT_TILING_CONFIG = TilingConfig()


def _unmarked_windows(
    words: np.ndarray, marked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and Karp-Rabin hash of each ``length``-word window that overlaps no tile."""
    prefix_sums = counts_to_offsets(marked)
    starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
    return starts, rolling_hashes(words, length)[starts]


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, text start, length), longest first, then leftmost first.

    Each pass binary searches for the longest length at which unmarked windows still share a hash,
    and marks all matches of that length.
    """
    item_marked = np.zeros(len(item), bool)
    text_marked = np.zeros(len(text), bool)

    def has_match(length: int) -> bool:
        item_hashes = set(_unmarked_windows(item, item_marked, length)[1].tolist())
        return not item_hashes.isdisjoint(
            _unmarked_windows(text, text_marked, length)[1].tolist()
        )

    tiles, max_length = [], min(len(item), len(text))
    while max_length >= min_length and has_match(min_length):
        length = max_length - bisect_left(
            range(max_length, min_length, -1), True, key=has_match
        )
        starts_by_hash = defaultdict(deque)
        for start, key in zip(*_unmarked_windows(text, text_marked, length)):
            starts_by_hash[key].append(start)
        for start, key in zip(*_unmarked_windows(item, item_marked, length)):
            item_span = slice(start, start + length)
            while starts_by_hash[key] and not item_marked[item_span].any():
                text_span = slice(
                    text_start := starts_by_hash[key].popleft(), text_start + length
                )
                if not text_marked[text_span].any() and np.array_equal(
                    item[item_span], text[text_span]
                ):
                    item_marked[item_span] = text_marked[text_span] = True
                    tiles.append((int(start), int(text_start), length))
        max_length = min(length - 1, int((~item_marked).sum()))
    return tiles


def _tokenize_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric runs and single Chinese or Japanese characters."""
    boundary_pattern = f"({_UNSPACED_SCRIPTS})|{_OTHER_PUNCTUATION}"
    spaced = pc.replace_substring_regex(texts, boundary_pattern, r" \1 ")
    return TextBlock.of(pc.utf8_lower(spaced)).words(_LETTER_BYTES)


def _compute_seeds(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = words.window_starts(width)
    return starts, rolling_hashes(hashes, width)[starts].view(np.int64)


def _tokenize_items(width: int, items: pa.RecordBatch) -> Columns:
    words = _tokenize_words(items["text"])
    hashes = words.hashes()
    starts, seeds = _compute_seeds(words, hashes, width)
    return {
        "item_key": items["item_key"],
        "words": to_list_array(words.offsets, hashes.view(np.int64)),
        "seeds": to_list_array(np.searchsorted(starts, words.offsets), seeds),
    }


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a size-capped bitmap of seed hashes. A huge benchmark only adds false positives."""
    target_bits = max(64, seeds.count() * _FILTER_BITS_PER_SEED)
    n_cells = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS) // 64
    by_cell = seeds.groupBy(*aliased_exprs(cell=f"shiftright(seed, 6) & {n_cells - 1}"))
    cells = by_cell.agg(
        *aliased_exprs(bits="bit_or(shiftleft(1L, int(seed & 63)))")
    ).toArrow()
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _extract_excerpts(
    seed_filter: Broadcast, width: int, rows: pa.RecordBatch
) -> Columns:
    """Return each text's seeds that pass the filter and the zero-terminated spans they cover."""
    words = _tokenize_words(rows["text"])
    bitmap = seed_filter.value
    hashes = words.hashes()
    starts, seeds = _compute_seeds(words, hashes, width)
    hits = np.flatnonzero(bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1)
    starts, seeds = starts[hits], seeds[hits]

    span_starts, span_ends = merge_spans(starts, starts + width, words.offsets)
    span_offsets = counts_to_offsets(span_ends - span_starts + 1)
    positions = ranges(span_starts, np.diff(span_offsets))
    excerpt = hashes.take(positions, mode="clip").view(np.int64)
    excerpt[span_offsets[1:] - 1] = 0
    offsets = span_offsets[np.searchsorted(span_starts, words.offsets)]
    return {
        "row_key": rows["row_key"],
        "excerpt": to_list_array(offsets, excerpt),
        "positions": to_list_array(
            offsets, positions - np.repeat(words.offsets[:-1], np.diff(offsets))
        ),
        "seeds": to_list_array(np.searchsorted(starts, words.offsets), seeds),
    }


def _build_seed_index(
    items: DataFrame, config: TilingConfig, checkpoint: Materializer
) -> DataFrame:
    """Build an inverted index of seeds, with the words each ``covers`` and its item's ``credit``.

    If an item's high-frequency seeds can't reach the threshold alone, any match must share another
    seed. They are then dropped, and the words they cover are credited to every candidate.
    """
    positions_expr = f"sequence(position, position + {config.min_words - 1})"
    seeds = checkpoint(
        items.select(
            "item_key", "n_words", F.posexplode("seeds").alias("position", "seed")
        )
        .groupBy("item_key", "n_words", "seed")
        .agg(
            *aliased_exprs(
                covers=f"array_distinct(flatten(collect_list({positions_expr})))"
            )
        )
    )
    is_frequent = aliased_exprs(is_stock=f"count(*) > {config.stock_phrase_items}")
    frequent_seeds = checkpoint(
        seeds.groupBy("seed").agg(*is_frequent).filter("is_stock")
    )
    flagged_seeds = lookup_join(seeds, frequent_seeds, ["seed"])
    item_credits = (
        flagged_seeds.filter("is_stock")
        .groupBy("item_key", "n_words")
        .agg(
            *aliased_exprs(credit="size(array_distinct(flatten(collect_list(covers))))")
        )
        .filter(f"NOT {config.reached('credit')}")
    )
    with_credit = flagged_seeds.join(item_credits, ["item_key", "n_words"], "left")
    return with_credit.filter("is_stock IS NULL OR credit IS NULL").drop("is_stock")


def _find_candidate_pairs(
    excerpts: DataFrame, index: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return pairs whose seed coverage, an upper bound on tile coverage, meets the threshold."""
    seeds = excerpts.select(
        "row_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    return (
        lookup_join(seeds, index, ["seed"], "inner")
        .groupBy("row_key", "item_key", "n_words", "credit")
        .agg(
            *aliased_exprs(
                touched="size(array_distinct(flatten(collect_list(covers))))"
            )
        )
        .filter(config.reached("touched + zeroifnull(credit)"))
        .select("row_key", "item_key")
    )


def _tile_pairs(pairs: DataFrame, min_length: int) -> DataFrame:
    arrow_type = pa.list_(pa.struct([(name, pa.int64()) for name in _TILE_FIELDS]))

    def tile_pair(
        item: np.ndarray, excerpt: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        tiles = greedy_tiles(item, excerpt, min_length)
        return [
            (item_start, positions[start], length)
            for item_start, start, length in tiles
        ]

    @F.arrow_udf(f"array<struct<{', '.join(f'{name} long' for name in _TILE_FIELDS)}>>")
    def compute_tiles(
        items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = zip(*(column.to_numpy(False) for column in (items, excerpts, positions)))
        return pa.array([tile_pair(*row) for row in rows], arrow_type)

    tiled = pairs.withColumn("tiles", compute_tiles("words", "excerpt", "positions"))
    covered = aliased_exprs(
        covered="reduce(tiles, 0L, (total, tile) -> total + tile.length)"
    )
    return tiled.select("row_key", "item_id", "n_words", "tiles", *covered)


@dataclass(frozen=True)
class ContaminationResult:
    """Matches between documents and benchmark items, as returned by ``find_contamination``."""

    corpus: Corpus
    found: DataFrame

    def matches(self) -> DataFrame:
        """Return ``coverage`` and ``tiles`` (in words) per matching ``doc_id`` and ``item_id``."""
        with_id = self.corpus.with_doc_id(self.found, "row_key", "doc_id")
        return with_id.select("doc_id", "item_id", "coverage", "tiles")

    def verdicts(self) -> DataFrame:
        """Return each document's ``contaminated`` flag, match count, and best item and coverage.

        Coverage ties are broken by the smallest item id. Clean documents have 0 count and coverage.
        """
        summary = self.found.groupBy("row_key").agg(
            *aliased_exprs(
                n_items="count(*)",
                coverage="max(coverage)",
                item_id="min_by(item_id, struct(-coverage, item_id))",
            )
        )
        return self.corpus.texts.join(summary, "row_key", "left").select(
            "doc_id",
            *aliased_exprs(
                contaminated="n_items IS NOT NULL",
                n_items="zeroifnull(n_items)",
                coverage="zeroifnull(coverage)",
                item_id="item_id",
            ),
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated documents, with all their columns."""
        return self.corpus.without(self.found.select("row_key").distinct())


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = DEFAULT_TILING_CONFIG,
) -> ContaminationResult:
    """Find documents that contain items from ``benchmark``, which has ``item_id`` and ``text``.

    Case, punctuation and whitespace are ignored. A document or item whose text is null or shorter
    than a tile matches nothing. Long texts are not truncated. The coverage threshold is inclusive.
    Items are deduplicated; duplicate documents and null ids are evaluated like any other row.
    Other columns are ignored. If the benchmark is empty, all documents are clean.
    """
    corpus = Corpus.of(documents)
    width = config.min_words
    valid_text = "make_valid_utf8(string(text))"
    with working_tables(corpus.spark, "tiling") as checkpoint:
        distinct_items = derive(
            benchmark.select("item_id", "text").distinct(), text=valid_text
        )
        keyed = checkpoint(
            distinct_items.withColumn("item_key", F.monotonically_increasing_id())
        )
        tokenized = map_blocks(
            keyed.drop("item_id"), partial(_tokenize_items, width), _ITEMS_SCHEMA
        )
        items = checkpoint(
            derive(
                tokenized.join(keyed.drop("text"), "item_key"), n_words="size(words)"
            )
        )

        seed_filter = _build_seed_filter(items.select(F.explode("seeds").alias("seed")))
        extract = partial(
            _extract_excerpts, corpus.spark.sparkContext.broadcast(seed_filter), width
        )
        excerpts = map_blocks(
            derive(corpus.texts, text=valid_text), extract, _EXCERPTS_SCHEMA
        )
        excerpts = checkpoint(excerpts.filter("size(seeds) > 0"))

        pairs = checkpoint(
            _find_candidate_pairs(
                excerpts,
                checkpoint(_build_seed_index(items, config, checkpoint)),
                config,
            )
        )
        with_items = lookup_join(pairs, items.drop("seeds"), ["item_key"], "inner")
        tiled = checkpoint(_tile_pairs(with_items.join(excerpts, "row_key"), width))
        matches = derive(
            tiled.filter(config.reached("covered")), coverage="covered / n_words"
        )
        return ContaminationResult(corpus, materialize(matches, "contamination"))

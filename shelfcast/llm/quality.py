"""Compression-based quality filters that flag text with an abnormal compression ratio.

Repetitive text compresses better than prose, while encoded or random text compresses worse. Longer
inputs give the compressor more context, so thresholds are banded by length. Fixed-size chunks are
also checked, because a repetitive half and a random half can average out to a normal ratio.

The static bands are wide enough to cover many kinds of writing. Where possible, the lower bound is
tightened using the ratios observed in the corpus for each language and length class.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import aliased_exprs
from shelfcast.llm.arrays import change_mask, mix64, rolling_hashes
from shelfcast.llm.blocks import Columns, TextBlock, Words, map_texts_to_struct
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import materialize

_LENGTH_CLASSES_PER_DOUBLING = 4
_PEER_GROUP_KEYS = ["language", "length_class"]
_SYMBOL_BYTES = bytes(byte in b"#*$%&|<>" for byte in range(256))
_REPEAT_WIDTH = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SIZES_SCHEMA = "n_bytes long, packed_bytes long"
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        _SIZES_SCHEMA,
        "packed_chunks array<int>",
    ]
)


class CompressionBand(NamedTuple):
    """Accepted ratio range (compressed / original size) for texts of at least ``min_bytes``."""

    min_bytes: int
    lowest: float
    highest: float


# Calibrated for zstandard level 3. Prose and source code fall within these bands, and
# Base64-encoded random bytes fall above them.
COMPRESSION_BANDS = (
    CompressionBand(0, 0.45, float("inf")),
    CompressionBand(128, 0.42, 1.00),
    CompressionBand(256, 0.38, 0.88),
    CompressionBand(512, 0.33, 0.80),
    CompressionBand(1024, 0.28, 0.74),
    CompressionBand(2048, 0.24, 0.71),
    CompressionBand(4096, 0.21, 0.69),
    CompressionBand(8192, 0.18, 0.67),
    CompressionBand(32768, 0.15, 0.65),
    CompressionBand(262144, 0.12, 0.63),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``max_odd_share`` caps the fraction of bytes in out-of-band chunks.

    A ratio is a low outlier in its peer group if it is more than ``fence`` interquartile ranges
    below the first quartile and more than the fraction ``min_shortfall`` below the median.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_share: float = 0.3
    fence: float = 3.0
    min_shortfall: float = 0.1


DEFAULT_RULES = QualityRules()


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = words.window_starts(_REPEAT_WIDTH)
    ngram_hashes = rolling_hashes(
        words.hashes() ^ mix64(words.owners()), _REPEAT_WIDTH
    )[starts]
    order = np.argsort(ngram_hashes)
    is_new = change_mask(ngram_hashes[order])
    repeat_starts = starts[order[~(is_new & np.roll(is_new, -1))]]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return is_repeated


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _get_compressor(level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level, write_content_size=False)


def _measure_sizes(level: int, texts: pa.Array) -> Columns:
    block = TextBlock.of(texts)
    compress = _get_compressor(level).compress
    return {
        "n_bytes": np.diff(block.offsets),
        "packed_bytes": [len(compress(text)) for text in block],
    }


def _compute_text_metrics(level: int, chunk_bytes: int, texts: pa.Array) -> Columns:
    block = TextBlock.of(texts)
    words = block.words()
    compress = _get_compressor(level).compress

    def count_flagged_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), block.offsets))

    continuation_bytes = count_flagged_bytes(
        np.frombuffer(block.data, np.uint8) >> 6 == 0b10
    )
    return {
        "n_words": words.counts,
        "word_chars": words.totals(words.ends - words.starts) - continuation_bytes,
        "n_symbols": count_flagged_bytes(
            np.frombuffer(block.data.translate(_SYMBOL_BYTES), bool)
        ),
        "n_dup_lines": [_count_duplicate_lines(text) for text in block],
        "n_repeat_words": words.totals(_flag_repeated_words(words)),
        **_measure_sizes(level, texts),
        "packed_chunks": [
            [
                len(compress(text[i : i + chunk_bytes]))
                for i in range(0, len(text), chunk_bytes)
            ]
            for text in block
        ],
    }


def _classify_compression_ratio(
    compressed_size: Column, size: Column, bands: tuple[CompressionBand, ...]
) -> Column:
    """Return ``repetitive`` below the band for ``size``, ``incompressible`` above it, else null."""
    label = F.when(size == 0, F.lit(None).cast("string"))
    for band in sorted(bands, reverse=True):
        too_low = compressed_size < size * band.lowest
        too_high = compressed_size > size * band.highest
        band_label = F.when(too_low, "repetitive").when(too_high, "incompressible")
        label = label.when(size >= band.min_bytes, band_label)
    return label


def _with_peer_group(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct and add its language (if any) and length class."""
    language = F.col("lang") if "lang" in documents.columns else F.lit(None)
    size = F.greatest(F.octet_length(F.col("text").cast("string")), F.lit(1))
    return documents.select(
        F.struct("*").alias("document"),
        F.coalesce(language.cast("string"), F.lit("")).alias("language"),
        F.floor(_LENGTH_CLASSES_PER_DOUBLING * F.log2(size)).alias("length_class"),
    )


def compute_ratio_lower_bounds(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ``lowest_usual`` ratio of in-band texts per ``language`` and ``length_class``.

    Quartiles are computed from a histogram. Each bound is capped by those of the two preceding
    length classes: shorter texts compress worse, so a higher bound can only come from heavy
    duplication.
    """
    sizes = map_texts_to_struct(
        F.col("document.text"), partial(_measure_sizes, rules.level), _SIZES_SCHEMA
    )
    compressed_size = sizes["packed_bytes"]
    n_bytes = sizes["n_bytes"]
    in_band = _classify_compression_ratio(
        compressed_size, n_bytes, rules.bands
    ).isNull()
    quartiles = (
        _with_peer_group(documents)
        .withColumn(
            "ratio", F.when(in_band, F.round(F.try_divide(compressed_size, n_bytes), 3))
        )
        .groupBy(*_PEER_GROUP_KEYS, "ratio")
        .count()
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(*aliased_exprs(q="percentile(ratio, array(0.25, 0.5, 0.75), count)"))
    )
    lower_bound = f"least(q[0] - {rules.fence}d * (q[2] - q[0]), (1 - {rules.min_shortfall}d) * q[1])"
    window = Window.partitionBy("language").orderBy("length_class").rowsBetween(-2, 0)
    return quartiles.select(
        *_PEER_GROUP_KEYS, F.min(F.expr(lower_bound)).over(window).alias("lowest_usual")
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    lower_bounds = materialize(
        compute_ratio_lower_bounds(documents, rules), "usual-ratios"
    )
    quality_cols = (column.alias(name) for name, column in _findings(rules).items())
    return lookup_join(
        _with_peer_group(documents), lower_bounds, _PEER_GROUP_KEYS
    ).select("document", *quality_cols)


def _findings(rules: QualityRules) -> dict[str, Column]:
    compute_metrics = partial(_compute_text_metrics, rules.level, rules.chunk_bytes)
    metrics = map_texts_to_struct(
        F.col("document.text"), compute_metrics, _METRICS_SCHEMA
    )
    n_words = metrics["n_words"]
    n_bytes = metrics["n_bytes"]
    compressed_size = metrics["packed_bytes"]

    def count_outlier_bytes(
        compressed_chunk_size: Column, bytes_left: Column
    ) -> Column:
        size = F.least(F.lit(rules.chunk_bytes), bytes_left)
        return F.when(
            _classify_compression_ratio(
                compressed_chunk_size, size, rules.bands
            ).isNull(),
            0,
        ).otherwise(size)

    remaining_bytes = F.sequence(n_bytes, F.lit(0), F.lit(-rules.chunk_bytes))
    outlier_sizes = F.zip_with(
        metrics["packed_chunks"], remaining_bytes, count_outlier_bytes
    )
    outlier_bytes = F.reduce(
        outlier_sizes, F.lit(0).cast("long"), lambda total, size: total + size
    )
    outlier_fraction = F.try_divide(outlier_bytes, n_bytes)
    too_short = n_words < rules.min_words
    too_many_repeats = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    reason = F.coalesce(
        F.when(too_short, "too_short").when(too_many_repeats, "repeated_words"),
        _classify_compression_ratio(compressed_size, n_bytes, rules.bands),
        F.when(outlier_fraction > rules.max_odd_share, "odd_chunks"),
        F.when(
            compressed_size < n_bytes * F.col("lowest_usual"), "unusually_repetitive"
        ),
    )
    return {
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
        "compression_ratio": F.try_divide(compressed_size, n_bytes),
        "odd_chunk_share": outlier_fraction,
    }


def assess_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each document's counts, compression metrics, ``kept`` flag and rejection reason.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated trigrams). ``base_failed`` flags too few words or too many repeated words; the
    remaining checks are compression-based. Only a histogram is shuffled.

    Null or empty texts have zero counts and null ratios, and are rejected as too short. Long texts
    are not truncated. Values exactly at a threshold pass. Texts with a null or missing ``lang``
    are treated as one language. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    return (
        _apply_quality_rules(documents, rules)
        .select("document.doc_id", "*")
        .drop("document")
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    return _apply_quality_rules(documents, rules).filter("kept").select("document.*")

"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary *codeword*. Each bit splits the languages into two classes and
has its own binary classifier over hashed byte n-grams. A text is labeled with the language whose
codeword is closest to the predicted bits, which tolerates a few bit errors. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2010): each bit is weighted by its classifier's
confidence and by that classifier's accuracy on the candidate language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import (
    derive,
    aliased_exprs,
    double_array_literal,
    text_literal,
)
from shelfcast.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    TextBlock,
    to_list_array,
    map_blocks,
    map_texts_to_struct,
)
from shelfcast.llm.corpus import working_tables

UNDETERMINED = "und"

# Sanity limit on distinct labels: ISO 639-3 defines fewer than 8,000 languages.
MAX_LANGUAGES = 10_000

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 18
_NO_FEATURE = 0
_SMOOTHING = 1e-7

# Margins are halved for a text with this many n-grams, so very short texts get low confidence.
_CONFIDENCE_PRIOR_NGRAMS = 20

# Exponent for converting codeword distance to similarity: distance ** -_SHARPNESS.
_SHARPNESS = 4

_MAX_EXHAUSTIVE_LANGUAGES = 6
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with a unique row per language and no constant columns.

    Uses an exhaustive code when there are few languages. Otherwise, picks the best-separated of
    several random codes with 10 * log2(num_languages) bits (Allwein, Schapire and Singer, 2000).
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (split_masks >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1

    def max_pairwise_similarity(code: np.ndarray) -> float:
        return max((code[:row] @ code[row]).max() for row in range(1, num_languages))

    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2.0 - 1, num_bits)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(20)),
        key=max_pairwise_similarity,
    )


def _extract_ngram_features(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the n-gram hashes at every byte for each order, and the text boundary offsets.

    Texts are lowercased and padded with spaces. ASCII non-letters are replaced with spaces.
    """
    padded = (b" %b   " % text for text in TextBlock.of(pc.utf8_lower(texts)))
    block = TextBlock.of(pa.array(padded, pa.large_binary()))
    letters = block.data.translate(_LETTERS_ONLY) + b"   "
    # XOR maps spaces to zero, so an all-space n-gram hashes to _NO_FEATURE.
    byte_windows = (
        np.ndarray(len(block.data), "<u4", letters, strides=(1,)) ^ 0x20202020
    )
    byte_windows[block.offsets[1:, None] - np.arange(1, 4)] = 0

    def hash_ngrams(order: int) -> np.ndarray:
        ngrams = byte_windows & np.uint32(2 ** (8 * order) - 1)
        hashes = ngrams * np.uint32(0x9E3779B1 * (2 * order + 1) % 2**32)
        return (hashes >> 32 - _FEATURE_BITS).astype(np.intp)

    return map(hash_ngrams, _NGRAM_ORDERS), block.offsets


def _count_ngrams(rows: pa.RecordBatch) -> Columns:
    """Count n-gram feature occurrences per language in a batch."""
    parts = []
    for language in pc.unique(rows["language"]).to_pylist():
        features, _ = _extract_ngram_features(
            rows["text"].filter(pc.equal(rows["language"], language))
        )
        counts = sum(
            np.bincount(feature_ids, minlength=2**_FEATURE_BITS)
            for feature_ids in features
        )
        counts[_NO_FEATURE] = 0
        observed_ids = np.flatnonzero(counts)
        parts.append(
            (np.full(len(observed_ids), language), observed_ids, counts[observed_ids])
        )
    return dict(zip(("language", "feature", "count"), map(np.concatenate, zip(*parts))))


def _bit_margins(weights: Broadcast, texts: pa.Array) -> Columns:
    """Compute the margin for each text and bit as the smoothed mean of its n-gram weights."""
    features, offsets = _extract_ngram_features(texts)
    weight_sums = np.zeros((len(weights.value), len(texts)))
    ngram_counts = np.zeros(len(texts))
    for feature_ids in features:
        ngram_counts += np.add.reduceat(
            feature_ids != _NO_FEATURE, offsets[:-1], dtype=np.int64
        )
        for bit_sums, bit_weights in zip(weight_sums, weights.value):
            bit_sums += np.add.reduceat(bit_weights.take(feature_ids), offsets[:-1])
    margins = (weight_sums / (ngram_counts + _CONFIDENCE_PRIOR_NGRAMS)).T
    return {
        "margins": to_list_array(
            np.arange(len(texts) + 1) * len(weight_sums), margins.ravel()
        )
    }


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def _margins(rows: DataFrame, weights: np.ndarray) -> Column:
    compute_margins = partial(
        _bit_margins, rows.sparkSession.sparkContext.broadcast(weights)
    )
    return map_texts_to_struct(_valid_text(), compute_margins, "margins array<double>")[
        "margins"
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Code matrix and per-bit classifiers. Size scales with language count, not document count.

    ``weights`` has shape (bits, features). ``code`` and ``trust`` have shape (languages, bits).
    ``trust`` holds the decoding weights, which sum to 1 for each language.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def _codebook(self) -> str:
        entries = (
            f"struct({text_literal(language)}, {double_array_literal(bits)}, {double_array_literal(decoding_weights)})"
            for language, bits, decoding_weights in zip(
                self.languages, self.code, self.trust
            )
        )
        schema = "array<struct<lang string, bits array<double>, trust array<double>>>"
        return f"CAST(array({', '.join(entries)}) AS {schema})"

    def predict(self, documents: DataFrame, min_score: float = 0.7) -> DataFrame:
        """Return ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` for each document.

        The score, from 0 to 1, is the closest codeword's similarity divided by the total over all
        codewords. A text scoring below ``min_score`` is flagged as ambiguous: it is very short,
        mixes languages, or is in an unknown language.

        Null texts and texts without letters are labeled ``und`` with score 0, as are all texts if
        the model has no languages. Long texts are not truncated. Ties are broken alphabetically.
        Predictions depend only on the text, so null IDs and duplicate rows are preserved and other
        columns are ignored. Empty input returns an empty DataFrame.
        """
        margins_df = documents.select(
            "doc_id",
            _has_letter().alias("has_letter"),
            _margins(documents, self.weights).alias("margins"),
        )
        losses = "transform(margins, (margin, bit) -> it.trust[bit] * exp(-it.bits[bit] * margin))"
        distance = f"reduce({losses}, 1e-9d, (total, loss) -> total + loss) AS distance"
        distances = (
            f"transform({self._codebook()}, it -> struct({distance}, it.lang AS lang))"
        )
        ranked_df = derive(
            margins_df, ranking=f"if(has_letter, sort_array({distances}), NULL)"
        )
        similarity = f"pow(ranking[0].distance / it.distance, {_SHARPNESS})"
        score = f"zeroifnull(try_divide(1, reduce(ranking, 0d, (total, it) -> total + {similarity})))"
        prediction_cols = aliased_exprs(
            lang_pred=f"nvl(get(ranking, 0).lang, '{UNDETERMINED}')",
            score=score,
            runner_up="get(ranking, 1).lang",
        )
        return ranked_df.select("doc_id", *prediction_cols).withColumn(
            "ambiguous", F.col("score") < min_score
        )


def _fit_bit_classifiers(counts_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """Fit Naive Bayes weights for each bit, weighting languages equally within each class."""
    totals_df = counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    frequencies_df = derive(
        counts_df.join(F.broadcast(totals_df), "language"), share="count / total"
    )

    def likelihood_sql(class_mask: np.ndarray) -> str:
        return f"(sum(share * {double_array_literal(class_mask / class_mask.sum())}[language]) + {_SMOOTHING}d)"

    log_ratios = (
        F.expr(f"ln({likelihood_sql(bit > 0)} / {likelihood_sql(bit < 0)})")
        for bit in code.T
    )
    table = (
        frequencies_df.groupBy("feature")
        .agg(F.array(*log_ratios).alias("weights"))
        .toArrow()
    )
    weights = np.zeros((code.shape[1], 2**_FEATURE_BITS), np.float32)
    fitted_weights = (
        pc.list_flatten(table["weights"]).to_numpy().reshape(-1, code.shape[1])
    )
    weights[:, table["feature"].to_numpy()] = fitted_weights.T
    return weights


def train_language_model(
    labeled_df: DataFrame, rows_per_language: int = 20_000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Languages with more than ``rows_per_language`` rows are downsampled to approximately that size
    using a hash of ``doc_id``.
    """
    lang = F.col("lang").cast("string")
    valid_df = labeled_df.filter(lang.isNotNull() & _has_letter())
    row_counts = dict(valid_df.groupBy(lang).count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, which can't all be languages"
        )
    languages = sorted(row_counts)
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.zeros((0, 2**_FEATURE_BITS), np.float32), code
        )

    lang_index = (F.array_position(F.lit(languages), lang) - 1).cast("int")
    hash_bucket = F.pmod(
        F.xxhash64("doc_id"),
        F.get(F.lit([row_counts[name] for name in languages]), lang_index),
    )
    sampled_df = valid_df.filter(hash_bucket < rows_per_language)
    train_df = sampled_df.select(
        lang_index.alias("language"), _valid_text().alias("text")
    )
    with working_tables(labeled_df.sparkSession, "language") as store:
        schema = "language int, feature int, count long"
        counts_df = map_blocks(train_df, _count_ngrams, schema, 4 * BLOCK_BYTES)
        counts_df = store(
            counts_df.groupBy("language", "feature").agg(F.sum("count").alias("count"))
        )
        weights = _fit_bit_classifiers(counts_df, code)

    margin_stats = (
        train_df.select(
            "language", F.posexplode(_margins(train_df, weights)).alias("bit", "margin")
        )
        .groupBy("language", "bit")
        .agg(*aliased_exprs(lean="avg(sign(margin))", size="avg(abs(margin))"))
        .toArrow()
    )
    indices = margin_stats["language"].to_numpy(), margin_stats["bit"].to_numpy()
    mean_sign = np.zeros(code.shape)
    mean_abs_margin = np.zeros(code.shape)
    mean_sign[indices], mean_abs_margin[indices] = (
        margin_stats["lean"].to_numpy(),
        margin_stats["size"].to_numpy(),
    )
    accuracy = (1 + mean_sign * code) / 2 + _SMOOTHING
    margin_scale = np.maximum(mean_abs_margin.mean(axis=0), _SMOOTHING).astype(
        np.float32
    )
    decoding_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, code, weights / margin_scale[:, None], decoding_weights
    )

"""Tests for quality metrics against brute force, and for compression bands on synthetic text."""

import base64
import textwrap

import zstandard

from shelfcast.llm import queries
from shelfcast.llm.license_templates import TEMPLATES
from shelfcast.llm.quality import (
    CompressionBand,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.texts import TextGenerator, make_documents_df, read_rows
from tests.support import assert_same_rows, get_physical_plan


def get_rejection_reasons(
    spark, texts: list[str], rules: QualityRules = QualityRules()
) -> list:
    quality_df = assess_quality(
        make_documents_df(spark, enumerate(texts)), rules
    ).orderBy("doc_id")
    return [row.reason for row in quality_df.collect()]


def test_metrics_match_brute_force(spark, data_dir):
    result_df = queries.compression_quality(spark, data_dir)
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in read_rows(data_dir)
    ]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_accepts_prose_of_varying_length(spark):
    generator = TextGenerator(9)
    texts = [
        generator.prose(num_words)
        for num_words in (50, 100, 300, 1000, 10_000, 100_000)
    ]
    texts.append(max((template.text for template in TEMPLATES), key=len))
    assert get_rejection_reasons(spark, texts) == [None] * len(texts)


def test_rejects_low_quality_text_missed_by_word_counts(spark):
    generator = TextGenerator(10)
    noise = " ".join(
        textwrap.wrap(base64.b64encode(generator.randbytes(3000)).decode(), 20)
    )
    boilerplate = " ".join(
        f"order-confirmation-number-{number:06}" for number in range(130)
    )
    texts = [
        noise,
        boilerplate,
        f"{noise} {boilerplate}",
        generator.prose(49),
        "buy it now " * 30,
    ]
    expected = [
        "incompressible",
        "repetitive",
        "odd_chunks",
        "too_short",
        "repeated_words",
    ]
    assert get_rejection_reasons(spark, texts) == expected


def test_compression_bounds_depend_on_length_and_are_inclusive(spark):
    text = TextGenerator(11).prose(200)
    compressed = zstandard.ZstdCompressor(3, write_content_size=False).compress(
        text[:512].encode()
    )
    ratio = len(compressed) / 512
    rules = QualityRules(
        bands=(
            CompressionBand(0, 0.99, 2),
            CompressionBand(512, ratio, ratio),
            CompressionBand(513, 0, 0.01),
        )
    )
    reasons = get_rejection_reasons(spark, [text[:511], text[:512], text[:513]], rules)
    assert reasons == ["repetitive", None, "incompressible"]


def test_detects_outliers_per_language_despite_heavy_duplication(spark):
    generator = TextGenerator(12)
    low_entropy_generator = TextGenerator(12, "ab ba ca da ac ed de".split())
    rows = [(n, generator.prose(generator.randint(300, 700)), "aa") for n in range(200)]
    rows += [(1000, " ||| ".join(generator.words(300)), "aa")]
    rows += [(2000 + n, low_entropy_generator.prose(500), "bb") for n in range(20)]
    rows += [
        (3000, TextGenerator(12, list("abcdefghijklmnopqrstuvwxyz")).prose(900), "aa")
    ] * 300
    quality_df = assess_quality(spark.createDataFrame(rows, ["doc_id", "text", "lang"]))
    rejected_df = quality_df.filter("NOT kept").select("doc_id", "reason")
    assert_same_rows(rejected_df, [(1000, "unusually_repetitive")])


def test_filter_computes_metrics_once_without_shuffling_text(spark, odd_dir):
    plan = get_physical_plan(
        filter_by_quality(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    )
    assert plan.count("measures(") == 1 and "Exchange hashpartitioning" not in plan

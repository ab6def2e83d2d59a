"""Queries that run each text operator on the ``documents`` table and return comparable results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.blocks import WORD_PATTERN
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.jaccard import find_near_duplicates
from shelfcast.llm.language import train_language_model
from shelfcast.llm.lattice import read_sentencepiece
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.likelihood import score_documents
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.quality import assess_quality
from shelfcast.llm.secrets import GENERIC_RULES, SecretLedger
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.llm.suffixes import remove_repeated_bytes
from shelfcast.llm.tokenization import tokenize_into_pieces
from shelfcast.sources.warehouse import Warehouse

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("documents")


def _is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents as held out by id checksum. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, with the notices and their wording."""
    return scan_licenses(_read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of generic-rule findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    scanned = SecretLedger.temporary(spark).scan(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles at 75% similarity."""
    return find_near_duplicates(_read_documents(spark, data_dir)).classes()


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, compression metrics and ``kept`` flag."""
    return assess_quality(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item, in any order."""
    benchmark = Warehouse(spark, data_dir).read("benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).verdicts()


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize the documents and split the token ids into pieces that fit a training sequence."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each piece's packed position, with its token ids replaced by a checksum."""
    pieces = build_training_pieces(documents)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing_layout(_read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(5)
    predictions = train_language_model(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 10% of the documents from training."""
    vocabulary = read_sentencepiece(get_tokenizer_path(SCORING_VOCABULARY))
    return score_documents(
        _read_documents(spark, data_dir), vocabulary, ~_is_held_out(10)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and output digest."""
    kept_text = F.array_join(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " ")
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return byte counts and an output digest."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

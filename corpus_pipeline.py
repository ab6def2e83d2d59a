"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source table directory. All but
the last preserve the input columns. See each stage's operator for how it handles nulls, duplicate
rows and empty tables.

``run`` returns the packing layout. When run as a script, this module also persists each stage's
output and the token ids for training.
"""

import argparse
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.corpus import working_tables
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.jaccard import find_near_duplicates
from shelfcast.llm.packing import assemble_sequences, pack_pieces
from shelfcast.llm.quality import filter_by_quality
from shelfcast.llm.queries import (
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    packing_layout,
    get_tokenizer_path,
    build_training_pieces,
)
from shelfcast.llm.secrets import DEFAULT_RULES, SecretLedger
from shelfcast.session import build_session
from shelfcast.sources import files
from shelfcast.sources.scratch import materialize
from shelfcast.sources.warehouse import Warehouse

# Directory where the secret scan persists its ledger between runs. If unset, it runs a full scan.
SECRET_LEDGER_CONFIG_KEY = "spark.shelfcast.secretLedger"


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or incompressible."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster."""
    return find_near_duplicates(docs).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of any item in the ``benchmark`` table."""
    return find_contamination(
        docs, Warehouse(spark, sf_dir).read("benchmark")
    ).clean_documents()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``, without dropping any documents."""
    ledger_dir = spark.conf.get(SECRET_LEDGER_CONFIG_KEY, None)
    ledger = (
        SecretLedger(spark, ledger_dir) if ledger_dir else SecretLedger.temporary(spark)
    )
    redacted = ledger.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", drop_poor_text),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = Warehouse(spark, sf_dir).read("documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with working_tables(spark, "stage") as materialize_stage:
        for _, stage in cleaning_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir), "packed")


def _build_packed_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS))


def _extra_input_fingerprints(source: Warehouse) -> dict[str, str]:
    """Return fingerprints of the non-document inputs, keyed by the stage that reads them."""
    benchmark_path = source.table_path("benchmark")
    return {
        "benchmark_decontamination": files.fingerprint(source.spark, benchmark_path),
        "secret_scans": " ".join(rule.version for rule in DEFAULT_RULES),
        "sequences": sha256(
            Path(get_tokenizer_path(PACKING_TOKENIZER)).read_bytes()
        ).hexdigest(),
    }


def build_training_data(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, str]:
    """Write each cleaning stage's output and the packed ``sequences``, and return their paths.

    Stages already completed on the same inputs are skipped, so an interrupted build resumes and a
    new benchmark does not rerun near-duplicate detection. Each output is written to its own
    directory in ``out_dir`` and never overwritten, so training can keep reading an older version.
    """
    source = Warehouse(spark, sf_dir)
    output = Warehouse(spark, out_dir)
    docs = source.read("documents")
    extra_fingerprints = _extra_input_fingerprints(source)
    upstream_id = files.fingerprint(spark, source.table_path("documents"))
    output_paths = {}
    for name, stage in [*STAGES[:-1], ("sequences", _build_packed_sequences)]:
        cache_key = sha256(
            f"{upstream_id} {extra_fingerprints.get(name, '')}".encode()
        ).hexdigest()
        version = output.note(name, cache_key)
        if not (version and files.exists(spark, output.path(name, version))):
            version = uuid4().hex
            stage(spark, docs, sf_dir).write.parquet(output.path(name, version))
            output.leave_note(name, cache_key, version)
        upstream_id, output_paths[name] = version, output.path(name, version)
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main() -> None:
    """Build the training data and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("out", help="the folder in which to keep every step's result")
    options = parser.parse_args()
    spark = build_session()
    for name, path in build_training_data(spark, options.data, options.out).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()

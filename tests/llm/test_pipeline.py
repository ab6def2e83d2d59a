"""End-to-end tests for the corpus pipeline on synthetic documents. The password used is fake."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from shelfcast.llm.tokenization import ID_TYPE
from tests.llm.texts import TextGenerator, write_corpus
from tests.support import assert_same_rows, inject_storage_failure

pytestmark = pytest.mark.usefixtures("tokenizers_present")


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    generator = TextGenerator(21)
    article = generator.prose(200)
    item = generator.prose(40)
    prefix = generator.prose(80)
    texts = [
        article,
        "buy now " * 100,
        generator.edited(article, 1),
        f"{generator.prose(100)} {item}",
        f"{prefix} password: correct-horse-battery",
        generator.prose(3000),
    ]
    corpus_dir = write_corpus(tmp_path, list(enumerate(texts)), [(1, item)])
    documents_df = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids_by_stage = [[0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 4, 5], [0, 4, 5]]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage(spark, documents_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        documents_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert documents_df.dtypes == source_df.dtypes
        assert sorted(row.doc_id for row in documents_df.collect()) == expected
    expected_texts = {0: article, 4: f"{prefix} [REDACTED]", 5: texts[5]}
    expected = [
        (doc_id, text, len(text), "theirs") for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(
        documents_df.select("doc_id", "text", "n_chars", "row_key"), expected
    )


@pytest.mark.parametrize(
    ("tables", "expected"), [("odd_dir", [None, 4, 8, 9, 13, 40]), ("empty_dir", [])]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables, expected):
    packed_df = corpus_pipeline.run(spark, request.getfixturevalue(tables))
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected],
    )


def test_build_resumes_recomputes_stale_stages_and_writes_token_ids(spark, tmp_path):
    generator = TextGenerator(22)
    prefix = generator.prose(80)
    item = generator.prose(60)
    texts = [f"{prefix} password: correct-horse-battery", item, "too short"]
    corpus_dir = write_corpus(tmp_path, list(enumerate(texts)))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))

    def build() -> dict[str, str]:
        return corpus_pipeline.build_training_data(
            spark, corpus_dir, str(tmp_path / "out")
        )

    def decode_output(output_paths: dict[str, str]) -> set[str]:
        (sequence,) = spark.read.parquet(output_paths["sequences"]).collect()
        pieces = np.split(np.frombuffer(sequence.ids, ID_TYPE), sequence.offsets[1:])
        return {tokenizer.decode(piece[:-1].tolist()) for piece in pieces}

    with inject_storage_failure(corpus_pipeline, "find_contamination"), pytest.raises(
        OSError
    ):
        build()
    with inject_storage_failure(corpus_pipeline, "find_near_duplicates"):
        first_paths = build()
        assert build() == first_paths
        pq.write_table(
            pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
        )
        second_paths = build()
    assert [
        name for name in first_paths if first_paths[name] == second_paths[name]
    ] == list(first_paths)[:2]
    assert decode_output(first_paths) == {f"{prefix} [REDACTED]", item}
    assert decode_output(second_paths) == {f"{prefix} [REDACTED]"}

"""Fixtures that provide corpus directories for the text operator tests."""

import os

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    leaked_text = " ".join(dict(EDGE_CASE_ROWS)[40].split()[5:30])
    benchmark_items = [
        (1, leaked_text),
        (1, leaked_text),
        (None, None),
        (2, ""),
        (3, "one"),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, benchmark_items)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("blank"), [(1, None), (2, "")], [(1, None)]
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "blank_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tokenizers_present() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")

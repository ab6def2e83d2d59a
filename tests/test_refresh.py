"""End-to-end CLI tests for stopping and resuming the pipeline and checking its outputs."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from shelfcast import catalog, cli
from shelfcast.marts.cleaning import CLEAN_DEMAND
from shelfcast.plans import queries
from shelfcast.plans.refresh import STAGES
from shelfcast.sources.extracts import EXTRACT_FORMATS, Extracts
from shelfcast.sources.replay import write_csv_extract
from shelfcast.sources.warehouse import read_source
from tests.support import sale


@pytest.fixture(scope="module")
def extracts_dir(spark, sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("extracts")
    for extract in EXTRACT_FORMATS:
        raw_df = read_source(spark, sample_dir, f"{extract.table}_raw")
        write_csv_extract(raw_df, extract, str(output_dir / f"{extract.table}.csv"))
    return str(output_dir)


@pytest.fixture(scope="module")
def refreshed(spark, extracts_dir, tmp_path_factory) -> Path:
    """Return the root of a warehouse whose refresh was stopped after the marts and resumed."""
    root = tmp_path_factory.mktemp("refreshed")
    command = [
        "refresh",
        "--extracts",
        extracts_dir,
        "--warehouse",
        str(root),
        "--trees",
        "3",
    ]
    assert cli.main([*command, "--stop-after", "marts"]) == 0
    files_before_resume = set(root.rglob("part-*"))
    assert not (root / "mart_tests.parquet").exists()
    assert cli.main(command) == 0
    assert files_before_resume < set(root.rglob("part-*"))
    return root


def test_fingerprint_changes_when_file_is_modified_in_place(spark, tmp_path):
    extracts = Extracts({"pricing": str(tmp_path)})
    fingerprints = set()
    for price in "12":
        (tmp_path / "prices.csv").write_text(f"Price\n{price}\n")
        fingerprints |= {extracts.fingerprint(spark), extracts.fingerprint(spark)}
    assert len(fingerprints) == 2


def test_cli_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(query.__doc__ in listing for query in catalog.get_all_queries().values())
    output_path = str(tmp_path / "coverage")
    assert (
        cli.main(
            ["query", "join_coverage", "--data", sample_dir, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1


def test_query_persists_side_outputs_to_warehouse(spark, sample_dir, warehouse):
    command = ["query", "approx_distinct_products", "--data", sample_dir]
    assert cli.main([*command, "--warehouse", warehouse.root]) == 0
    assert warehouse.read("assortment_sketches").count() > 0
    assert cli.main([*command, "--warehouse", warehouse.root]) == cli.EXIT_BAD_INPUT

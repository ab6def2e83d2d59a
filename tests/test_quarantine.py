"""Test the strict load and quarantine replay on synthetic extracts with unparseable values."""

from pathlib import Path

import pytest

from shelfcast import cli
from shelfcast.functions.parsing import ParseOptions
from shelfcast.plans import quarantine
from shelfcast.sources import files
from shelfcast.sources.extracts import INVENTORY_EXTRACT
from shelfcast.sources.warehouse import Warehouse
from tests.support import inject_storage_failure, to_sorted_tuples

SPELLINGS = ParseOptions(("d/M/yyyy",), ("tbd",))
EXTRACTS = {
    "demand": """Date,Sales Quantity,Price,Promotions
2024-01-05,1,N/A,No
5/2/2024,2,1.5,No
5/2/2024,2,1.5,No
2024-03-05,4,tbd,No
5/4/2024,8,1.5,perhaps
""",
    "inventory": INVENTORY_EXTRACT.header,
    "pricing": "Price,Sales Volume\n1,16\n",
}


@pytest.mark.parametrize("step", [(files, "move_contents"), (Warehouse, "replace")])
def test_interrupted_replay_completes_on_retry_and_is_idempotent(
    warehouse, tmp_path, step
):
    for table, csv_text in EXTRACTS.items():
        (tmp_path / f"{table}.csv").write_text(csv_text)
    command = [
        "strict-load",
        "--extracts",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    assert cli.main(command) == 0
    files_after_load = set(Path(warehouse.table_path("demand")).glob("part-*"))
    with inject_storage_failure(*step), pytest.raises(OSError):
        quarantine.replay_quarantines(warehouse, SPELLINGS)

    parse_flags = ["--date-format", "d/M/yyyy", "--missing-token", "tbd"]
    assert cli.main(["replay", "--warehouse", warehouse.root, *parse_flags]) == 0
    files_after_replay = set(Path(warehouse.root).rglob("*part-*"))
    quarantine.replay_quarantines(warehouse, SPELLINGS)
    assert (
        files_after_load
        < files_after_replay
        == set(Path(warehouse.root).rglob("*part-*"))
    )
    assert to_sorted_tuples(quarantine.summarize_outcomes(warehouse, SPELLINGS)) == [
        ("demand", "loaded", "2024-01", 1, 1),
        ("demand", "quarantined", "2024-04", 1, 8),
        ("demand", "recovered", "2024-02", 2, 4),
        ("demand", "recovered", "2024-03", 1, 4),
        ("pricing", "loaded", None, 1, 16),
    ]

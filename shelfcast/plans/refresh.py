"""Full refresh pipeline: runs every batch job in order, from CSV extracts to a saved model.

Stages exchange data only through the warehouse. A stage is marked finished after its last write
and invalidated before it reruns, so partially written output is never treated as complete.
"""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame

from shelfcast.errors import MissingInputError
from shelfcast.functions.formulas import aliased_exprs, union_all
from shelfcast.marts.staging import Staging
from shelfcast.modeling.demand_model import FULL_TREES, TreeSettings
from shelfcast.modeling.splitting import TRAIN_FRACTION
from shelfcast.plans import learning, loading, publishing
from shelfcast.plans.loading import SOURCE_TABLES
from shelfcast.plans.publishing import MARTS
from shelfcast.sources import files
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline job, its upstream dependencies, and the tables and CSV exports it writes.

    ``options`` returns the configuration that affects its outputs. The stage reruns if it changes.
    """

    run: Callable[["Refresh"], object]
    needs: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()
    exports: tuple[str, ...] = ()
    options: Callable[["Refresh"], object] = lambda job: None


@dataclass
class _RunState:
    """A run's ``finished`` stages with their options, and the stages with ``stale`` outputs."""

    run_id: str | None = None
    finished: dict[str, str] = field(default_factory=dict)
    stale: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Refresh:
    """A warehouse refresh run. Restarting it with the same ``run_id`` resumes it.

    Only the first stage reads ``extracts``. With no extracts and no ``run_id``, any later stage
    can run on the existing warehouse contents, regardless of how they were produced.
    """

    extracts: Extracts | None
    warehouse: Warehouse
    run_id: str | None = None
    settings: TreeSettings = FULL_TREES
    train_fraction: float = TRAIN_FRACTION

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the unfinished stages in order, through ``stop_after``, and return their names."""
        if stop_after is not None:
            _get_stage(stop_after)
        executed = []
        for name in STAGES:
            if not self.is_finished(name):
                self.run_stage(name)
                executed.append(name)
            if name == stop_after:
                break
        return executed

    def run_stage(self, name: str) -> object:
        """Run a stage even if finished, mark downstream stages stale, and return its result."""
        stage, state = _get_stage(name), self._progress()
        stale_dependencies = [
            dependency for dependency in stage.needs if dependency in state.stale
        ]
        if stale_dependencies:
            raise MissingInputError(
                f"stage {name} needs the output of {', '.join(stale_dependencies)}, "
                "which is unfinished or out of date"
            )
        if name == "ingest" and self.extracts is None:
            raise MissingInputError("stage ingest needs the extracts")
        affected_stages = _with_dependents(name)
        state.stale = sorted(affected_stages.union(state.stale))
        for stage_name in affected_stages:
            state.finished.pop(stage_name, None)
        self._record(state)
        log.info("running stage %s", name)
        result = stage.run(self)
        state.stale.remove(name)
        state.finished[name] = repr(stage.options(self))
        self._record(state)
        return result

    def is_finished(self, name: str) -> bool:
        """Check that this run finished the stage with the same options and committed its outputs."""
        stage = _get_stage(name)
        output_paths = [
            *map(self.warehouse.table_path, stage.tables),
            *map(self.warehouse.export_path, stage.exports),
        ]
        return self._progress().finished.get(name) == repr(stage.options(self)) and all(
            files.is_committed(self.warehouse.spark, path) for path in output_paths
        )

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given warehouse tables, keyed by name."""
        return {name: self.warehouse.read(name) for name in names}

    def row_counts(self) -> DataFrame:
        """Return the row count of every table and train/test export of a finished refresh."""
        outputs = self.tables(
            table for stage in STAGES.values() for table in stage.tables
        )
        outputs |= {
            split_name: learning.read_side(self.warehouse, split_name)
            for split_name in learning.SIDES
        }
        return union_all(
            df.agg(*aliased_exprs(output_name=f"'{name}'", row_count="count(*)"))
            for name, df in outputs.items()
        )

    @property
    def _progress_file(self) -> str:
        return self.warehouse.path("notes", "refresh.json")

    def _progress(self) -> _RunState:
        spark, state = self.warehouse.spark, _RunState()
        if files.exists(spark, self._progress_file):
            try:
                state = _RunState(
                    **json.loads(files.read_text(spark, self._progress_file))
                )
            except json.JSONDecodeError:
                log.warning(
                    "%s is damaged; no stage counts as finished", self._progress_file
                )
        if self.run_id in (None, state.run_id):
            return state
        return replace(state, run_id=self.run_id, finished={})

    def _record(self, state: _RunState) -> None:
        files.write_text(
            self.warehouse.spark, self._progress_file, json.dumps(asdict(state))
        )


def _clean(job: Refresh) -> None:
    loading.clean(
        job.warehouse.read("demand"), job.warehouse.read("pricing"), job.warehouse
    )


def _rebuild_marts(job: Refresh) -> None:
    inputs = job.tables(("demand_clean", "inventory", "pricing"))
    publishing.rebuild_marts(Staging.over(*inputs.values()), job.warehouse)


STAGES = {
    "ingest": Stage(
        lambda job: loading.ingest(job.extracts, job.warehouse),
        tables=SOURCE_TABLES,
        options=lambda job: job.extracts
        and (job.extracts.line_breaks, job.extracts.spellings),
    ),
    "quality": Stage(
        lambda job: loading.report_quality(job.tables(SOURCE_TABLES), job.warehouse),
        needs=("ingest",),
        tables=("quality_findings",),
    ),
    "clean": Stage(
        _clean, needs=("ingest",), tables=("demand_clean",), exports=("demand_clean",)
    ),
    "marts": Stage(_rebuild_marts, needs=("ingest", "clean"), tables=MARTS),
    "mart_tests": Stage(
        lambda job: publishing.check_marts(job.tables(MARTS), job.warehouse),
        needs=("marts",),
        tables=("mart_tests",),
    ),
    "encode": Stage(
        lambda job: learning.encode_features(job.warehouse),
        needs=("marts",),
        tables=("demand_features_encoded",),
    ),
    "split": Stage(
        lambda job: learning.export_split(job.warehouse, job.train_fraction),
        needs=("marts",),
        exports=learning.SIDES,
        options=lambda job: job.train_fraction,
    ),
    "train": Stage(
        lambda job: learning.train_and_evaluate(job.warehouse, job.settings),
        needs=("split",),
        tables=("predictions",),
        options=lambda job: job.settings,
    ),
}


def _get_stage(name: str) -> Stage:
    if name not in STAGES:
        raise ValueError(
            f"there is no stage {name}; the stages are {', '.join(STAGES)}"
        )
    return STAGES[name]


def _with_dependents(name: str) -> set[str]:
    affected_stages = {name}
    for stage_name, stage in STAGES.items():
        if affected_stages.intersection(stage.needs):
            affected_stages.add(stage_name)
    return affected_stages

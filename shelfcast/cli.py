"""Retail demand, stock and pricing analytics on Apache Spark."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast import catalog
from shelfcast.errors import CheckpointError, ColumnError, MissingInputError
from shelfcast.functions.parsing import ParseOptions
from shelfcast.incremental.tables import MIN_BUCKETS
from shelfcast.modeling.demand_model import FULL_TREES, DemandModel
from shelfcast.modeling.scoring import forecast_plan
from shelfcast.modeling.splitting import TRAIN_FRACTION
from shelfcast.plans import publishing, quarantine, retraining
from shelfcast.plans.learning import MODEL_NAME
from shelfcast.plans.loading import SOURCE_TABLES
from shelfcast.plans.refresh import STAGES, Refresh
from shelfcast.session import build_session
from shelfcast.settings import QUERY_WAREHOUSE
from shelfcast.sources import files
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import jobs
from shelfcast.streaming.runner import LandingZone

EXIT_ASSERTIONS_FAILED = 1
EXIT_BAD_INPUT = 2

# Job name -> (builder, names of the arguments it takes after the landing zone and warehouse).
_STREAMING_JOBS = {
    "ingest_demand": (jobs.ingest_demand, ("line_breaks",)),
    "demand_features": (jobs.demand_features, ("pricing",)),
    "score_demand": (jobs.score_demand, ("pricing", "model")),
    "weekly_sales": (jobs.weekly_sales, ()),
    "monthly_sales": (jobs.monthly_sales, ("demand",)),
    "quality_monitor": (jobs.quality_monitor, ()),
    "reorder_alerts": (jobs.reorder_alerts, ("buckets",)),
    "current_inventory": (jobs.current_inventory, ("inventory", "buckets")),
    "price_history": (jobs.price_history, ("buckets",)),
    "stock_position": (jobs.stock_position, ("sales_landing", "buckets")),
}


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_model(warehouse: Warehouse) -> DemandModel:
    return DemandModel.load(warehouse.spark, warehouse.model_path(MODEL_NAME))


def list_queries(_: Namespace) -> None:
    """List the named queries."""
    for package in catalog.QUERY_PACKAGES:
        print(f"{package}:")
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<27}{query.__doc__}")


def run_query(options: Namespace) -> None:
    """Run a named query on a directory of source tables, and show or write its result."""
    spark = _get_or_create_session()
    if options.warehouse and files.exists(spark, options.warehouse):
        raise FileExistsError(
            f"{options.warehouse} exists; a query needs a new warehouse"
        )
    spark.conf.set(QUERY_WAREHOUSE, options.warehouse)
    try:
        result = catalog.get_all_queries()[options.name](spark, options.data)
    finally:
        spark.conf.unset(QUERY_WAREHOUSE)
    if options.output is None:
        result.show(options.show)
    elif options.csv:
        write_csv(result, options.output, mode="error")
    else:
        result.write.parquet(options.output)


def _build_parse_options(options: Namespace) -> ParseOptions:
    return ParseOptions(tuple(options.date_format), tuple(options.missing_token))


def _build_extracts(options: Namespace) -> Extracts:
    overrides = {
        table: getattr(options, table)
        for table in SOURCE_TABLES
        if getattr(options, table)
    }
    extracts = Extracts.in_folder(options.extracts, **overrides)
    return replace(
        extracts,
        line_breaks=options.line_breaks,
        spellings=_build_parse_options(options),
    )


def run_refresh(options: Namespace) -> None:
    """Load CSV extracts, then clean, build marts, test, split and train; resumes if interrupted."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    if not (options.extracts or options.stage):
        raise MissingInputError(
            "give --extracts, or a --stage to run on the warehouse as it is"
        )
    extracts = _build_extracts(options) if options.extracts else None
    run_id = options.run_id or (extracts and extracts.fingerprint(warehouse.spark))
    tree_params = replace(FULL_TREES, trees=options.trees)
    refresh = Refresh(extracts, warehouse, run_id, tree_params, options.train_fraction)
    if not options.stage:
        print("stages run:", ", ".join(refresh.run(options.stop_after)) or "none")
    elif isinstance(result := refresh.run_stage(options.stage), DataFrame):
        result.show()


def run_retraining(options: Namespace) -> None:
    """Train on the stored features, and replace the saved model if the new one performs better."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    tree_params = replace(FULL_TREES, trees=options.trees)
    retraining.retrain(warehouse, options.train_fraction, tree_params).show()


def load_strictly(options: Namespace) -> None:
    """Load CSV extracts, quarantining rows with unparseable values."""
    quarantine.load_with_quarantine(
        _build_extracts(options), Warehouse(_get_or_create_session(), options.warehouse)
    )


def replay_quarantines(options: Namespace) -> None:
    """Retry quarantined rows with extra date formats and null tokens, and load those that parse."""
    quarantine.replay_quarantines(
        Warehouse(_get_or_create_session(), options.warehouse),
        _build_parse_options(options),
    )


def check_marts(options: Namespace) -> int:
    """Run the assertions on the stored marts; the exit status is 1 if any fails."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    marts = {name: warehouse.read(name) for name in publishing.MARTS}
    results, passed = publishing.check_marts(marts, warehouse)
    results.orderBy("passed", "mart", "column_name").show(
        results.count(), truncate=False
    )
    return 0 if passed else EXIT_ASSERTIONS_FAILED


def score_plan(options: Namespace) -> None:
    """Forecast a plan with the warehouse's saved model, overwriting the plan_forecast table."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    plan = warehouse.spark.read.parquet(options.plan)
    forecast = forecast_plan(_load_model(warehouse), plan, warehouse.read("pricing"))
    warehouse.replace("plan_forecast", forecast)


def run_stream(options: Namespace) -> None:
    """Run a streaming job that updates warehouse tables from files in a landing directory."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)

    def resolve_arg(arg_name: str) -> object:
        if arg_name == "sales_landing" and options.sales_landing is None:
            raise MissingInputError(f"{options.name} needs --sales-landing")
        if arg_name in options:
            return getattr(options, arg_name)
        return (
            _load_model(warehouse) if arg_name == "model" else warehouse.read(arg_name)
        )

    build_job, arg_names = _STREAMING_JOBS[options.name]
    job = build_job(
        LandingZone(options.landing), warehouse, *map(resolve_arg, arg_names)
    )
    job.start(options.every).awaitTermination()
    if options.compact:
        job.compact()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, has_warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if has_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
        return subparser

    def add_line_break_option(subparser: ArgumentParser) -> None:
        subparser.add_argument(
            "--no-line-breaks",
            dest="line_breaks",
            action="store_false",
            help="no cell spans lines",
        )

    def add_parse_options(subparser: ArgumentParser) -> None:
        subparser.add_argument(
            "--date-format", action="append", default=[], help="such as d/M/yyyy"
        )
        subparser.add_argument(
            "--missing-token", action="append", default=[], help="such as tbd"
        )

    def add_extract_options(subparser: ArgumentParser, required: bool) -> None:
        subparser.add_argument(
            "--extracts", required=required, help="folder of the three CSV extracts"
        )
        for table in SOURCE_TABLES:
            subparser.add_argument(
                f"--{table}", help=f"name in that folder, if not {table}.csv"
            )
        add_line_break_option(subparser)
        add_parse_options(subparser)

    def add_training_options(subparser: ArgumentParser) -> None:
        subparser.add_argument("--trees", type=int, default=FULL_TREES.trees)
        subparser.add_argument("--train-fraction", type=float, default=TRAIN_FRACTION)

    add_command("list", list_queries, has_warehouse=False)

    query = add_command("query", run_query, has_warehouse=False)
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder of <table>.parquet source tables"
    )
    query.add_argument("--output", help="new folder to write the whole result to")
    query.add_argument(
        "--warehouse", default="", help="new folder to keep its other outputs in"
    )
    query.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    query.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    refresh = add_command("refresh", run_refresh)
    add_extract_options(refresh, required=False)
    add_training_options(refresh)
    refresh.add_argument(
        "--run-id", help="what to resume; by default, the same extracts"
    )
    stage_group = refresh.add_mutually_exclusive_group()
    stage_group.add_argument("--stage", choices=STAGES, help="run this stage only")
    stage_group.add_argument("--stop-after", choices=STAGES)

    add_training_options(add_command("retrain", run_retraining))
    add_extract_options(add_command("strict-load", load_strictly), required=True)
    add_parse_options(add_command("replay", replay_quarantines))
    add_command("check", check_marts)
    add_command("score", score_plan).add_argument(
        "--plan", required=True, help="Parquet plan table"
    )

    stream = add_command("stream", run_stream)
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; by default, catch up and stop'
    )
    stream.add_argument(
        "--buckets", type=int, default=MIN_BUCKETS, help="about one per GB"
    )
    stream.add_argument(
        "--sales-landing", type=LandingZone, help="for stock_position: the sales files"
    )
    stream.add_argument(
        "--compact", action="store_true", help="after catching up, fold the loads"
    )
    add_line_break_option(stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (MissingInputError, ColumnError, CheckpointError, FileExistsError) as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT

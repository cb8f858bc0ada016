"""Command-line interface: ``spendwright STORE COMMAND``. Can be invoked from any scheduler."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendwright.analysis import queries as analysis
from spendwright.estimates import queries as estimates
from spendwright.identity import queries as identity
from spendwright.models import queries as models
from spendwright.operators.joins import union_all
from spendwright.plans import build, exports, incremental, ingest, refresh
from spendwright.quality import queries as quality
from spendwright.reports import queries as reports
from spendwright.session import session_builder
from spendwright.sources import archives, prices
from spendwright.sources.csv_tables import read_lookups, list_unused_exports
from spendwright.sources.filesystem import FileSystem, RefusedInputError
from spendwright.sources.folder import BATCH_BYTES
from spendwright.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMA
from spendwright.sources.store import Store
from spendwright.streaming import runner
from spendwright.streaming.archives import (
    DELIVERIES,
    get_fallback_folders,
    ingest_job,
    count_rejected_deliveries,
)
from spendwright.streaming.jobs import JOBS
from spendwright.warehouse import MissingTableError, Warehouse, read_settings

SUCCESS, FINDINGS = 0, 1

logger = logging.getLogger(__name__)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (models, reports, quality, analysis, identity, estimates)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


class Commands:
    """CLI command handlers. Each returns ``FINDINGS`` if input was rejected or a test failed."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options
        self.store = Store(spark, options.store)
        self.warehouse = Warehouse(self.store, settings=read_settings(self.store.files))
        self.scope = self.warehouse.settings.scope

    def adopt(self) -> int:
        """Register a folder's Parquet inputs as external tables, without copying them."""
        fs = FileSystem(self.spark, self.options.folder)
        paths = {name: fs.absolute(f"{name}.parquet") for name in INPUT_SCHEMAS}
        existing_paths = {name: path for name, path in paths.items() if fs.exists(path)}
        ingest.register_external_tables(self.store, existing_paths)
        print("Adopted:", ", ".join(existing_paths) or "nothing")
        return SUCCESS if existing_paths else FINDINGS

    def load_lookups(self) -> int:
        """Load the ownership rules, group names and price series map from CSV."""
        ingest.load_lookups(self.store, self.options.folder)
        return SUCCESS

    def load(self) -> int:
        """Load zip archives, replacing any rows previously loaded from them."""
        deliveries = ingest.load_deliveries(self.store, self._volumes(), self.scope)
        return self._report(deliveries, "status = 'rejected'")

    def backfill(self) -> int:
        """Backfill each fiscal year from its latest annual archives, resuming if interrupted."""
        first_year = self.options.first_year or self.scope.first_fiscal_year
        last_year = self.options.last_year or self.scope.last_fiscal_year
        agencies = self.options.agency
        summary = ingest.backfill(
            self.store, self._volumes(), first_year, last_year, agencies, self.scope
        )
        return self._report(summary, "files_rejected > 0")

    def reload_year(self) -> int:
        """Replace one fiscal year's annual files with their latest versions."""
        year = self.options.year
        deliveries = ingest.reload_fiscal_year(
            self.store, self._volumes(), year, self.scope
        )
        return self._report(deliveries, "status = 'rejected'")

    def load_prices(self) -> int:
        """Overwrite the price history from a folder of downloaded series."""
        return (
            SUCCESS if ingest.load_prices(self.store, self._downloads()) else FINDINGS
        )

    def build(self) -> int:
        """Rebuild and test staging, the star schema and the marts."""
        build.build_warehouse(self.store, self.warehouse)
        return self._report(build.compute_stored_table_stats(self.store, build.LAYERS))

    def merge(self) -> int:
        """Incrementally merge newly loaded data into the built tables."""
        merged = incremental.merge_new_loads(self.store, self.warehouse)
        print("Merged." if merged else "Nothing new to merge.")
        return SUCCESS

    def restate(self) -> int:
        """Apply the ownership rules from a lookup folder and show the reassigned spend."""
        rules = read_lookups(self.spark, self.options.folder)["supplier_ownership"]
        return self._report(
            incremental.restate_ownership(self.store, self.warehouse, rules)
        )

    def test(self) -> int:
        """Run the data tests on the built tables."""
        with self.store.change() as change:
            build.write_test_results(change, self.warehouse)
        return self._report(self.store["test_results"], "NOT passed")

    def export(self) -> int:
        """Export the dashboard or analyst tables as CSV."""
        export_fn = (
            exports.export_for_analysts
            if self.options.analyst
            else exports.export_report
        )
        print(export_fn(self.store, self.warehouse).folder)
        return SUCCESS

    def full_refresh(self) -> int:
        """Reload prices, then rebuild, test and export everything."""
        return self._finish(
            refresh.full_refresh(self.store, self.warehouse, self._downloads())
        )

    def monthly_refresh(self) -> int:
        """Reload the current fiscal year and the prices, then rebuild, test and export."""
        inputs = (
            self._volumes(),
            self._downloads(),
            self.options.run_date,
            self.options.merge,
        )
        return self._finish(
            refresh.monthly_refresh(self.store, self.warehouse, *inputs)
        )

    def publish(self) -> int:
        """Run the monthly refresh for each given date, publishing only if no input was rejected."""
        inputs = (
            self._volumes(),
            self._downloads(),
            self.options.run_dates,
            self.options.reports,
        )
        runs = refresh.execute_scheduled_runs(self.store, self.warehouse, *inputs)
        return self._report(runs, "NOT succeeded")

    def stream(self) -> int:
        """Update a streaming table from a folder of incoming zip archives or raw Parquet files."""
        job = JOBS[self.options.job](self.warehouse)
        folder = self.options.folder
        read_options = {"maxBytesPerTrigger": self.options.batch_bytes}
        if job.name == DELIVERIES:
            job = ingest_job(self.scope, folder)
            source_stream = archives.stream_zip_files(
                self.spark, folder, **read_options
            )
        else:
            source_stream = (
                self.spark.readStream.options(**read_options)
                .schema(RAW_SCHEMA)
                .parquet(folder)
            )
        initial_rejected_count = count_rejected_deliveries(self.store)
        runner.start(
            self.store, job, source_stream, self.options.every
        ).awaitTermination()
        return (
            FINDINGS
            if count_rejected_deliveries(self.store) > initial_rejected_count
            else SUCCESS
        )

    def queries(self) -> int:
        """List all queries with their descriptions."""
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return SUCCESS

    def query(self) -> int:
        """Show a query's first rows, or write the full result as Parquet."""
        query = QUERIES[self.options.name]
        result = query(
            self.spark, self.options.store, **_parse_filters(query, self.options.filter)
        )
        if self.options.output is None:
            return self._report(result)
        result.write.parquet(self.options.output)
        return SUCCESS

    def unused(self) -> int:
        """List superseded exports and folders no longer referenced by any table."""
        fallback_folders = (
            [] if self.options.superseded else get_fallback_folders(self.store)
        )
        folders = self.store.unused_folders(fallback_folders)
        for root in exports.FOLDERS:
            folders += list_unused_exports(self.spark, self.store.files.absolute(root))
        for folder in folders:
            print(folder)
        return SUCCESS

    def _finish(self, result: refresh.Refresh) -> int:
        print(result.export.folder)
        return FINDINGS if result.is_stale else SUCCESS

    def _volumes(self) -> DataFrame:
        return archives.read_zip_files(self.spark, self.options.archives)

    def _downloads(self) -> DataFrame:
        series_names = dict(entry.split("=", 1) for entry in self.options.series)
        return union_all(
            prices.read_price_files(self.spark, folder, series_names)
            for folder in self.options.prices
        )

    def _report(self, df: DataFrame, failure_condition: str = "false") -> int:
        df.orderBy(df.columns[:2]).show(self.options.rows, truncate=80)
        return SUCCESS if df.filter(failure_condition).isEmpty() else FINDINGS


def _parse_filters(query: Callable, filter_args: Sequence[Sequence[str]]) -> dict:
    """Parse ``--filter`` options into query arguments. A column without values is unfiltered."""
    filters: dict[str, list[str] | None] = {}
    for column, *allowed_values in filter_args:
        filters[column] = [*(filters.get(column) or []), *allowed_values] or None
    parameters = inspect.signature(query).parameters
    if filters and "filters" in parameters:
        return {"filters": filters}
    if unknown := sorted(filters.keys() - parameters.keys()):
        raise RefusedInputError(
            f"{query.__name__} cannot be filtered by {', '.join(unknown)}"
        )
    return filters


_ARGUMENTS = {
    "folder": {},
    "archives": {"nargs": "+", "help": "zip files, or folders of them"},
    "year": {"type": int},
    "job": {"choices": list(JOBS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "see the queries command",
    },
    "--first-year": {"type": int},
    "--last-year": {"type": int},
    "--agency": {
        "action": "append",
        "help": "an agency code; all agencies if left out",
    },
    "--prices": {
        "action": "append",
        "required": True,
        "help": "a folder of files named <series id>.csv; repeat it for several downloads",
    },
    "--series": {
        "action": "append",
        "default": [],
        "metavar": "ID=NAME",
        "help": "a series name",
    },
    "--run-date": {"type": date.fromisoformat, "default": date.today()},
    "--run-dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": [date.today()],
    },
    "--reports": {
        "help": "the folder to publish to; exports/report in the store if left out"
    },
    "--filter": {
        "action": "append",
        "nargs": "+",
        "default": [],
        "metavar": ("COLUMN", "VALUE"),
        "help": "a slicer and its allowed values; may be repeated",
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most input per batch",
    },
    "--superseded": {
        "action": "store_true",
        "help": "also list streamed deliveries that are kept only in case a newer one goes bad",
    },
    "--merge": {
        "action": "store_true",
        "help": "merge into the built tables, without a rebuild",
    },
    "--analyst": {
        "action": "store_true",
        "help": "the analysts' tables, not the dashboard's",
    },
    "--every": {"help": "keep running at this interval, such as '10 minutes'"},
    "--output": {"help": "a folder that does not exist yet"},
}

_COMMANDS = {
    Commands.adopt: ["folder"],
    Commands.load_lookups: ["folder"],
    Commands.load: ["archives"],
    Commands.backfill: ["archives", "--first-year", "--last-year", "--agency"],
    Commands.reload_year: ["year", "archives"],
    Commands.load_prices: ["--prices", "--series"],
    Commands.build: [],
    Commands.merge: [],
    Commands.restate: ["folder"],
    Commands.test: [],
    Commands.export: ["--analyst"],
    Commands.full_refresh: ["--prices", "--series"],
    Commands.monthly_refresh: [
        "archives",
        "--prices",
        "--series",
        "--run-date",
        "--merge",
    ],
    Commands.publish: ["archives", "--prices", "--series", "--run-dates", "--reports"],
    Commands.stream: ["job", "folder", "--every", "--batch-bytes"],
    Commands.queries: [],
    Commands.query: ["name", "--filter", "--output"],
    Commands.unused: ["--superseded"],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="spendwright", description="Procurement risk analytics on Spark."
    )
    parser.add_argument("store", help="the folder that holds the warehouse")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spendwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return options.run(Commands(spark, options))
    except MissingTableError as error:
        parser.error(str(error))
    except RefusedInputError as error:
        logger.error("%s", error)
        return FINDINGS

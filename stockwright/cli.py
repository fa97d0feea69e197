"""Command-line interface. Failed commands exit with a non-zero status so schedulers detect them."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockwright import catalog
from stockwright.backlog.lines import SPREADSHEET_FEED
from stockwright.config import COMPANIES, LEDGER_YEARS, Companies, PlanningParameters
from stockwright.extracts.profiles import profile_tables
from stockwright.functions.dates import PERIOD_NAMES, period
from stockwright.planning import replanning, state
from stockwright.planning.cards import get_live_items
from stockwright.plans import (
    analysis,
    erp_export,
    ingest,
    land,
    ledger_pull,
    refresh,
    rollup,
    stores,
)
from stockwright.session import build_session
from stockwright.sinks.files import SharedPath
from stockwright.sinks.store import Store
from stockwright.sources.erp import (
    ERP_TABLES,
    CopiedErp,
    ErpSource,
    JdbcErp,
    ParquetErp,
)
from stockwright.sources.landing import ExportFolders
from stockwright.sources.tables import read_tables
from stockwright.streaming.queries import STREAMS

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _create_erp_source(spark: SparkSession, args: Arguments) -> ErpSource:
    layout = json.loads(args.layout.read_text("utf-8")) if args.layout else {}
    if args.erp.startswith("jdbc:"):
        return JdbcErp(spark, {"url": args.erp}, **layout)
    if args.layout or args.command == "ingest":
        return CopiedErp(spark, args.erp, **layout)
    return ParquetErp(spark, args.erp)


def _get_companies(args: Arguments) -> Companies:
    return Companies(args.live, tuple(args.legacy))


def run_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the listed jobs on a folder of input tables."""
    job = catalog.discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        "output": args.output,
        "period": args.period,
        "vendors": args.vendors,
        "endpoints": args.endpoints,
        "since": args.since,
        "spreadsheet_sources": args.spreadsheet_sources,
        "parameters": args.set and PlanningParameters.from_text(dict(args.set)),
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unknown := sorted(options.keys() - job_params.keys()):
        raise ValueError(f"{args.job} does not take {', '.join(unknown)}")
    if "as_of" in job_params:
        options["as_of"] = args.as_of
    return job(spark, args.data, **options)


def ingest_tables(spark: SparkSession, args: Arguments) -> None:
    """Ingest the ERP's per-company source tables into the input tables."""
    companies = args.companies or _get_companies(args).all
    ingest.ingest(
        _create_erp_source(spark, args), Store(spark, args.data), companies, args.tables
    )


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export ERP feeds as date-stamped CSV files."""
    companies = args.companies or _get_companies(args).all
    results = erp_export.export_feeds(
        _create_erp_source(spark, args),
        args.exports,
        args.as_of,
        args.feeds,
        companies,
        args.years,
        args.live,
    )
    if failed_files := [result.file_name for result in results if result.error]:
        raise RuntimeError(
            f"These exports failed, all others were written: {', '.join(failed_files)}"
        )
    return erp_export.export_report(SharedPath(spark, args.exports), results)


def build(spark: SparkSession, args: Arguments) -> None:
    """Build the stores from folders of CSV exports, and merge them."""
    landing = ExportFolders(spark, args.exports, args.fallback)
    warehouse = stores.Warehouse(spark, args.warehouse)
    log.info(
        "Table sizes: %s",
        stores.build(landing, warehouse, args.mode, _get_companies(args)),
    )


def land_exports(spark: SparkSession, args: Arguments) -> None:
    """Load a folder's current CSV exports into the export_rows input table."""
    landing = ExportFolders(spark, args.exports, args.fallback)
    landed_count = land.land_exports(
        landing, [*erp_export.ERP_FEEDS, SPREADSHEET_FEED], Store(spark, args.data)
    )
    log.info("Landed %d exports", landed_count)


def land_pages(spark: SparkSession, args: Arguments) -> None:
    """Load a folder's saved API responses into the api_pages input table."""
    land.land_pages(args.pages, Store(spark, args.data))


def set_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the initial load: export all companies and build all stores."""
    warehouse = stores.Warehouse(spark, args.warehouse)
    refresh.run_initial_load(
        _create_erp_source(spark, args),
        args.exports,
        warehouse,
        args.as_of,
        _get_companies(args),
    )
    return refresh.compute_control_totals(warehouse.combined)


def refresh_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the live company, rebuild its store and merge it with the history store."""
    warehouse = stores.Warehouse(spark, args.warehouse)
    refresh.refresh(
        _create_erp_source(spark, args),
        args.exports,
        warehouse,
        args.as_of,
        _get_companies(args),
    )
    return refresh.compute_control_totals(warehouse.combined)


def roll_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Aggregate the legacy ledgers of an ERP replica or a history store into a monthly store."""
    return rollup.roll_up_history(
        Store(spark, args.source), Store(spark, args.store), args.live
    )


def pull_ledger(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load the item ledger into a store, resuming from its saved cursors."""
    ledger = _create_erp_source(spark, args).table(
        "item_ledger", _get_companies(args).all
    )
    ledger_pull.pull_new_entries(
        ledger, Store(spark, args.store), args.as_of, args.years
    )


def spend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run vendor spend diagnostics on a built store."""
    reporting_period = period(args.period or "ytd", args.as_of)
    return analysis.diagnose_spend(
        Store(spark, args.store), reporting_period, args.vendors or ()
    )


def plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the planning tables to a built store, using the planner edits and settings in DATA."""
    edits, settings = read_tables(spark, args.data, "planner_edits", "app_settings")
    store = Store(spark, args.store)
    parameters = state.read_stored_parameters(store, dict(args.set))
    analysis.log_spikes(store, args.as_of, parameters, args.live)
    return analysis.plan(store, edits, settings, args.as_of, parameters)


def save(spark: SparkSession, args: Arguments) -> None:
    """Save planning parameters and locations' budget groups in a store, where rebuilds keep them."""
    state.save_settings(Store(spark, args.store), args.set, args.map)


def replan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replan from the tables in DATA using a store's saved settings, and value the plan per budget group."""
    ledger, items, edits = read_tables(
        spark, args.data, "item_ledger", "item_master", "planner_edits"
    )
    return replanning.replan(
        Store(spark, args.store),
        ledger,
        get_live_items(items, args.live),
        edits,
        args.as_of,
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the supplier scorecard to a built store."""
    return analysis.score_suppliers(Store(spark, args.store), args.live)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates a table as files arrive in the input tables."""
    store = Store(spark, args.store)
    STREAMS[args.stream].start(
        args.data, store, args.every, args.batch_files
    ).awaitTermination()


def profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a store's tables and log its size and build metadata."""
    store = Store(spark, args.store)
    log.info(
        "%s holds %d bytes; metadata: %s",
        store.root,
        store.root.size(),
        store.metadata(),
    )
    return profile_tables(store)


_KEY_VALUE_ARG_SPEC = {
    "nargs": "+",
    "type": lambda text: text.partition("=")[::2],
    "default": (),
}
_ARGUMENTS = {
    "job": {
        "metavar": "JOB",
        "choices": catalog.discover_jobs(),
        "help": "a name shown by 'list'",
    },
    "stream": {"choices": STREAMS},
    "data": {"help": "folder of input tables"},
    "erp": {"help": "folder of the ERP's tables, or a jdbc: URL"},
    "exports": {"help": "folder of CSV exports"},
    "pages": {
        "help": "folder of source_system=S/pull_date=D/endpoint=E/<id>.<status>.json"
    },
    "warehouse": {"help": "folder of the history, live and combined stores"},
    "source": {"help": "folder of the tables to read"},
    "store": {"help": "folder of one store"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--layout": {
        "type": Path,
        "help": "JSON with table_pattern, table_names, captions and constants",
    },
    "--tables": {"nargs": "+", "choices": ERP_TABLES, "default": tuple(ERP_TABLES)},
    "--live": {"default": COMPANIES.live, "help": "the company that still trades"},
    "--legacy": {
        "nargs": "*",
        "default": COMPANIES.legacy,
        "help": "frozen companies, in order",
    },
    "--companies": {"nargs": "+", "help": "default: all"},
    "--feeds": {
        "nargs": "+",
        "choices": erp_export.ERP_FEEDS,
        "default": erp_export.ERP_FEEDS,
    },
    "--years": {
        "type": int,
        "default": LEDGER_YEARS,
        "help": "years of ledger history",
    },
    "--fallback": {"help": "folder to use for feeds that EXPORTS lacks"},
    "--mode": {"choices": stores.BUILD_MODES, "default": "live"},
    "--output": {"help": "store for the tables that the job writes"},
    "--period": {"choices": PERIOD_NAMES},
    "--vendors": {"nargs": "+"},
    "--endpoints": {"nargs": "+"},
    "--since": {"type": date.fromisoformat, "help": "leave out earlier API pulls"},
    "--spreadsheet-sources": {
        "nargs": "+",
        "help": "sources whose API pages are ignored",
    },
    "--set": {
        **_KEY_VALUE_ARG_SPEC,
        "metavar": "KEY=VALUE",
        "help": "planning parameters",
    },
    "--map": {
        **_KEY_VALUE_ARG_SPEC,
        "metavar": "LOCATION=GROUP",
        "help": "budget groups",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--batch-files": {"type": int, "help": "most files to take in one batch"},
    "--save": {"help": "write the whole result to this new Parquet folder"},
}

_ERP = "erp --layout --as-of --live --legacy"
_JOB_OPTIONS = "--period --vendors --endpoints --since --spreadsheet-sources --set"
_COMMANDS = {
    "run": (run_job, f"job data --as-of --output {_JOB_OPTIONS} --save"),
    "ingest": (ingest_tables, "erp data --layout --live --legacy --companies --tables"),
    "export": (export, f"{_ERP} exports --feeds --companies --years"),
    "land-exports": (land_exports, "exports data --fallback"),
    "land-pages": (land_pages, "pages data"),
    "build": (build, "exports warehouse --fallback --mode --live --legacy"),
    "setup": (set_up, f"{_ERP} exports warehouse"),
    "refresh": (refresh_daily, f"{_ERP} exports warehouse"),
    "rollup": (roll_up, "source store --live"),
    "pull-ledger": (pull_ledger, f"{_ERP} store --years"),
    "spend": (spend, "store --as-of --period --vendors --save"),
    "plan": (plan, "store data --as-of --set --live"),
    "save": (save, "store --set --map"),
    "replan": (replan, "store data --as-of --live --save"),
    "score": (score, "store --live"),
    "stream": (stream, "stream data store --every --batch-files"),
    "profile": (profile, "store"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stockwright", description="Supply-chain analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' accepts.")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, save=None)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:31}{job.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    try:
        result = args.action(build_session(), args)
    except (ValueError, RuntimeError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(60, truncate=40)
    return 0

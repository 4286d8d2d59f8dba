"""Build and query a sales warehouse.

A source is a directory of extracts or a JDBC URL. A warehouse is a directory, a JDBC URL, or catalog:NAME for a
database in the Spark catalog.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.load import load_clean_zone
from tallyhouse.jobs.refresh import refresh
from tallyhouse.jobs.steps import Journal, Outcome
from tallyhouse.plans.schemas import STAR_SCHEMAS
from tallyhouse.plans.star import Star, corrected_star
from tallyhouse.reports.adhoc import run_sql
from tallyhouse.reports.pack import write_report_pack
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import SourceError
from tallyhouse.sources.readers import DatabaseSource, FileSource, Source
from tallyhouse.sources.schemas import ESSENTIAL_SCHEMAS, SOURCE_SCHEMAS
from tallyhouse.storage.database import Database
from tallyhouse.storage.tables import MissingTableError
from tallyhouse.storage.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    FolderWarehouse,
    Warehouse,
)

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "reports",
    "quality",
    "analytics",
    "matching",
    "models",
)
OUTPUT_HELP = (
    "a new Parquet folder for the whole result; without it, the first rows are shown"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if an input is missing or invalid, or if any output fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in _discover_queries().items():
            print(f"{name:<30} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args)
    except (SourceError, MissingTableError) as error:
        log.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--database-settings",
        type=Path,
        metavar="FILE",
        help='JSON for every JDBC URL, such as {"properties": {"user": "..."}, "connections": 16}',
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    subparser = subparsers.add_parser(
        "refresh", help="rebuild the CSV zones and the warehouse from the sources"
    )
    subparser.add_argument("--main", required=True, help="the main order system")
    subparser.add_argument(
        "--branch", help="the branch order system; left out if it cannot be read"
    )
    subparser.add_argument(
        "--format", default="parquet", help="the format of extracts in folders"
    )
    subparser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PLACE"),
        help="the path or database name of a source table, where it is not the usual one",
    )
    subparser.add_argument(
        "--branch-columns",
        type=Path,
        metavar="FILE",
        help='JSON that renames the columns of branch tables, such as {"branch_orders": {"Order ID": "orderid"}}',
    )
    subparser.add_argument(
        "--essential",
        action="store_true",
        help="demand only the columns that the star needs",
    )
    subparser.add_argument(
        "--corrected",
        action="store_true",
        help="one header per order, and keep the branch's customers and products",
    )
    subparser.add_argument(
        "--raw-zone", help="the folder for the consolidated sources as CSV"
    )
    subparser.add_argument("--clean-zone", help="the folder for the star schema as CSV")
    subparser.add_argument("--warehouse", help="the warehouse to load")
    subparser.add_argument(
        "--journal", help="a folder for this run's progress; give it again to resume"
    )
    subparser.set_defaults(run=_refresh)

    subparser = subparsers.add_parser(
        "load", help="load the warehouse from an existing clean zone"
    )
    subparser.add_argument("--clean-zone", required=True)
    subparser.add_argument("--warehouse", required=True)
    subparser.set_defaults(run=_load)

    subparser = subparsers.add_parser(
        "reports", help="write the report pack and print its headline figures"
    )
    subparser.add_argument("--warehouse", required=True)
    subparser.add_argument("--output", required=True, help="the folder for the pack")
    subparser.set_defaults(run=_reports)

    subparser = subparsers.add_parser(
        "sql", help="run a Spark SQL statement on the warehouse"
    )
    subparser.add_argument("--warehouse", required=True)
    subparser.add_argument("--output", help=OUTPUT_HELP)
    subparser.add_argument("statement")
    subparser.set_defaults(run=_sql)

    subparser = subparsers.add_parser(
        "query", help="run one of the named queries on a folder of Parquet extracts"
    )
    subparser.add_argument("name", choices=_discover_queries(), metavar="NAME")
    subparser.add_argument("--sources", required=True, help="the folder of extracts")
    subparser.add_argument("--output", help=OUTPUT_HELP)
    subparser.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the named queries")
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    result = refresh(
        spark,
        _create_source(args.main, args),
        _create_source(args.branch, args) if args.branch else None,
        raw_zone=args.raw_zone,
        clean_zone=args.clean_zone,
        warehouse=_create_warehouse(spark, args) if args.warehouse else None,
        journal=Journal(spark, args.journal) if args.journal else None,
        schemas=ESSENTIAL_SCHEMAS if args.essential else SOURCE_SCHEMAS,
        branch_columns=_read_json(args.branch_columns),
        plan_star=corrected_star if args.corrected else Star,
    )
    return _report_outcomes(result.outcomes)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    return _report_outcomes(
        load_clean_zone(spark, _create_warehouse(spark, args), args.clean_zone)
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> int:
    pack = write_report_pack(spark, _create_warehouse(spark, args), args.output)
    summary_reports = {
        name: pack.reports[name] for name in ("fact_verification", "shipping_status")
    }
    for name, df in (summary_reports | dict(pack.highlights)).items():
        formatted_cols = {
            column: F.format_number(column, 2)
            for column, dtype in df.dtypes
            if dtype == "double"
        }
        print(name)
        df.withColumns(formatted_cols).show(truncate=False)
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _create_warehouse(spark, args)
    tables = {}
    for name in STAR_SCHEMAS:
        try:
            tables[name] = warehouse.read(name)
        except MissingTableError as error:
            log.warning("%s", error)
    return _write_or_show(run_sql(spark, tables, args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    return _write_or_show(
        _discover_queries()[args.name](spark, args.sources), args.output
    )


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tallyhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=False)
    return 0


def _report_outcomes(outcomes: Sequence[Outcome]) -> int:
    for outcome in outcomes:
        status = (
            f"{outcome.row_count:,} rows" if outcome.ok else f"FAILED {outcome.error}"
        )
        print(
            f"{outcome.zone:<10} {outcome.table:<24} {status}{' (already done)' if outcome.resumed else ''}"
        )
    return 0 if all(outcome.ok for outcome in outcomes) else 1


def _create_source(location: str, args: argparse.Namespace) -> Source:
    if location.startswith("jdbc:"):
        return DatabaseSource(_create_database(location, args), dict(args.table))
    return FileSource(location, args.format, dict(args.table))


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    location = args.warehouse
    if location.startswith("jdbc:"):
        return DatabaseWarehouse(spark, _create_database(location, args))
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return FolderWarehouse(spark, location)


def _create_database(url: str, args: argparse.Namespace) -> Database:
    return Database(url, **_read_json(args.database_settings))


def _read_json(path: Path | None) -> dict:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}

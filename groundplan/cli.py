"""Run the registry jobs and reports from the command line."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from groundplan import plans, streaming
from groundplan.plans.export import records
from groundplan.plans.ingest.unpack import ingest_archives
from groundplan.plans.load.entities import ENTITIES
from groundplan.plans.load.publish import publish_to_database
from groundplan.plans.load.warehouse import Warehouse, load_entities
from groundplan.plans.prepare.snapshots import prepare_any_system, prepare_snapshot
from groundplan.plans.refresh import refresh_from_archives
from groundplan.plans.reports.land_use import (
    dominant_land_use,
    compute_land_use_breakdown,
)
from groundplan.plans.reports.listing import list_records
from groundplan.plans.reports.potential import building_potential
from groundplan.plans.reports.stock import query_entities
from groundplan.session import build_session
from groundplan.sinks.database import connect
from groundplan.sinks.prepared_store import PreparedStore


def _discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Map each job name to its ``run_*`` entry point."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(import_module(module_info.name)).items():
                if name.startswith("run_") and function.__module__ == module_info.name:
                    jobs[name.removeprefix("run_")] = function
    return jobs


_EXPORTERS = {
    "geoparquet": records.export_district_geoparquet,
    "json": records.export_records_json,
    "pages": records.export_listing_pages,
}
_ARGUMENTS = {
    "urls": {"nargs": "+", "help": "addresses of ZIP archives; file: URLs work too"},
    "statement": {"help": "SQL over the tables buildings and parcels"},
    "job": {
        "choices": sorted(_discover_jobs()),
        "metavar": "job",
        "help": "one of %(choices)s",
    },
    "--data": {"required": True, "help": "folder of the Parquet tables"},
    "--raw": {"required": True, "help": "folder of the raw zone"},
    "--prepared": {"required": True, "help": "folder of the prepared zone"},
    "--warehouse": {
        "required": True,
        "help": "folder of the building and parcel tables",
    },
    "--work": {
        "required": True,
        "help": "folder that holds raw, prepared and warehouse",
    },
    "--day": {"required": True, "help": "the snapshot, as yyyyMMdd"},
    "--days": {"nargs": "+", "help": "the snapshots to read; all by default"},
    "--strict": {"action": "store_true", "help": "fail if any input cannot be used"},
    "--join-in": {
        "choices": ("degrees", "source"),
        "default": "degrees",
        "help": "where containment is tested",
    },
    "--any-system": {
        "action": "store_true",
        "help": "accept other projections, datum shifts and edited files",
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--options": {
        "type": Path,
        "help": "JSON file with connection options, such as user and password",
    },
    "--num-results": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "rows per page",
    },
    "--page": {"type": int, "default": 0, "help": "the page, counted from 0"},
    "--format": {"choices": tuple(_EXPORTERS), "required": True},
    "--to": {"required": True, "help": "folder to export to"},
    "--json": {
        "help": "write the whole result to this folder as JSON, instead of showing its first rows"
    },
}
_MAX_DISPLAY_ROWS = 1000


def _build_archive_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.createDataFrame(
        [(url, args.day) for url in args.urls], "url string, day string"
    )


def _read_prepared(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return PreparedStore(spark, args.prepared).read(args.days)


def _get_pagination_args(args: argparse.Namespace) -> dict[str, int]:
    return {
        name: value
        for name, value in vars(args).items()
        if name in ("num_results", "page")
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch archives and unpack their building and parcel layers."""
    ingest_archives(_build_archive_df(spark, args), args.raw, strict=args.strict)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join a raw snapshot's buildings to their parcels."""
    prepare = prepare_any_system if args.any_system else prepare_snapshot
    prepare(spark, args.raw, args.prepared, args.day, args.join_in, args.strict)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a prepared snapshot into the building and parcel tables."""
    load_entities(
        PreparedStore(spark, args.prepared), Warehouse(spark, args.warehouse), args.day
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a prepared snapshot into a relational database."""
    database = connect(
        spark, args.url, json.loads(args.options.read_text()) if args.options else None
    )
    publish_to_database(PreparedStore(spark, args.prepared).read([args.day]), database)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest, prepare and load a day, and report on its districts."""
    return refresh_from_archives(
        _build_archive_df(spark, args), args.work, args.day, strict=args.strict
    ).report


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export prepared snapshots for other tools."""
    _EXPORTERS[args.format](_read_prepared(spark, args), args.to)


def _list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a page of building and parcel records."""
    return list_records(_read_prepared(spark, args), **_get_pagination_args(args))


def _land_use(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find each district's most popular land use."""
    return dominant_land_use(_read_prepared(spark, args), **_get_pagination_args(args))


def _potential(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the ten districts with most room for new buildings."""
    return building_potential(_read_prepared(spark, args))


def _breakdown(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the built area of every land use in every district."""
    return compute_land_use_breakdown(_read_prepared(spark, args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the loaded tables."""
    warehouse = Warehouse(spark, args.warehouse)
    return query_entities(
        spark,
        args.statement,
        {entity.table: warehouse.read(entity) for entity in ENTITIES},
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any job with its default parameters on a folder of Parquet tables."""
    return _discover_jobs()[args.job](spark, args.data)


_COMMANDS = {
    "ingest": (_ingest, "--raw --day --strict urls"),
    "prepare": (_prepare, "--raw --prepared --day --join-in --any-system --strict"),
    "load": (_load, "--prepared --warehouse --day"),
    "publish": (_publish, "--prepared --day --url --options"),
    "refresh": (_refresh, "--work --day --strict --json urls"),
    "export": (_export, "--prepared --days --format --to"),
    "list": (_list, "--prepared --days --num-results --page --json"),
    "land-use": (_land_use, "--prepared --days --num-results --page --json"),
    "potential": (_potential, "--prepared --days --json"),
    "breakdown": (_breakdown, "--prepared --days --json"),
    "sql": (_sql, "--warehouse --json statement"),
    "run": (_run, "--data --json job"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="groundplan", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active SparkSession, creating one if needed."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("groundplan").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.json:
        records.export_json(result, args.json)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)

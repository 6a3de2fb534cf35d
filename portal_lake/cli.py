"""The ``portal-lake`` command: ingest datasets, query and look after a lake, and run the ready-made plans."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.functions.naming import DEFAULT_CATALOG, DEFAULT_SCHEMA
from portal_lake.jobs import maintenance
from portal_lake.jobs.catalog import catalog, open_table
from portal_lake.jobs.ingest import (
    INGEST_PAGING,
    build_dataset_list,
    ingest_from_portals,
)
from portal_lake.jobs.locations import table_uri
from portal_lake.jobs.manifest import verify_tables
from portal_lake.jobs.publish import PublishOptions
from portal_lake.jobs.retention import plan_retention, superseded_folders
from portal_lake.jobs.undo import rollback_refresh
from portal_lake.plans.registry import PLANS
from portal_lake.session import build_session
from portal_lake.sources.lake import Lake
from portal_lake.sources.paging import CONTENT_TYPES, Paging
from portal_lake.sources.portal import PortalClient
from portal_lake.sources.table_writer import DEFAULT_LAYOUT, TableLayout

TOKEN_VARIABLE = "PORTAL_APP_TOKEN"

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a dataset or table needs attention, and 2 for a wrong request."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("portal_lake").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (LookupError, ValueError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 2


def ingest(args: argparse.Namespace) -> int:
    """Copy datasets from a portal into typed tables, and register them in the lake's catalog."""
    paging = Paging(args.page_size, args.content_type, args.readers)
    options = PublishOptions(
        args.on_fault,
        args.format,
        TableLayout(args.min_rows_per_group, args.max_rows_per_group),
    )
    client = PortalClient(
        app_token=os.environ.get(TOKEN_VARIABLE),
        timeout=args.timeout,
        attempts=args.attempts,
    )
    lake = _lake(args)
    datasets = build_dataset_list(
        lake.spark,
        args.portal,
        args.dataset_ids,
        args.catalog,
        args.schema,
        dict(args.type),
    )
    choices = {
        "apply_overrides": True,
        "only_changed": args.only_changed,
        "resume_as": args.resume_as,
    }
    report = ingest_from_portals(lake, datasets, client, paging, options, **choices)
    _write_or_show(report.drop("description"), args)
    return int(not report.where(F.col("status") != "loaded").isEmpty())


def tables(args: argparse.Namespace) -> None:
    """List the entries of the lake's catalog, each with a URI that other engines can open."""
    lake = _lake(args)
    _write_or_show(
        catalog(lake).read().drop("action").select("*", table_uri(lake)),
        args,
        truncate=False,
    )


def sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query over tables of the lake's catalog."""
    lake = _lake(args)
    for name in args.table:
        schema_name, _, table_name = name.rpartition(".")
        open_table(lake, schema_name or DEFAULT_SCHEMA, table_name, args.catalog)
    _write_or_show(lake.spark.sql(args.query), args)


def verify(args: argparse.Namespace) -> int:
    """Report the tables whose files differ from the manifest."""
    damaged = verify_tables(_lake(args)).where(F.col("verdict") == "damaged")
    _write_or_show(damaged, args)
    return int(not damaged.isEmpty())


def compact(args: argparse.Namespace) -> None:
    """Rewrite a table of many small files into few large ones."""
    logger.info("%s", maintenance.compact(_lake(args), args.table_path))


def rollback(args: argparse.Namespace) -> None:
    """Undo the last replacement of a table."""
    restored = maintenance.roll_back(_lake(args), args.table_path)
    logger.info("%s has %d rows again", args.table_path, restored.count())


def undo(args: argparse.Namespace) -> None:
    """Take back what the latest ingest did to the tables of some datasets."""
    lake = _lake(args)
    _write_or_show(
        rollback_refresh(
            lake, build_dataset_list(lake.spark, args.portal, args.dataset_ids)
        ),
        args,
    )


def retention(args: argparse.Namespace) -> None:
    """List the folders that later runs have superseded, and that may therefore be deleted."""
    lake = _lake(args)
    copies = (
        plan_retention(lake)
        .where(F.col("action") == "delete")
        .select("folder", "total_bytes")
    )
    _write_or_show(copies.union(superseded_folders(lake)), args, truncate=False)


def plans(args: argparse.Namespace) -> None:
    """List the ready-made plans."""
    print(
        "\n".join(
            f"{name:<28}{_docstring_summary(plan)}" for name, plan in PLANS.items()
        )
    )


def run(args: argparse.Namespace) -> None:
    """Run a ready-made plan over a folder of input tables."""
    plan = PLANS[args.plan]
    lake_root = (
        {"root": args.root} if "root" in inspect.signature(plan).parameters else {}
    )
    _write_or_show(plan(_create_session(args), args.data_dir, **lake_root), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="portal-lake", description="Open-data portals as typed lake tables."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, on_lake: bool = True, has_result: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            function.__name__,
            help=_docstring_summary(function),
            description=_docstring_summary(function),
        )
        sub.set_defaults(command=function)
        if on_lake:
            sub.add_argument("--root", required=True, help="path or URI of the lake")
        if has_result:
            sub.add_argument(
                "--output", help="write the whole result as Parquet to this new folder"
            )
            sub.add_argument(
                "--show",
                type=int,
                default=50,
                help="rows to print without --output (%(default)s)",
            )
        return sub

    _add_ingest_arguments(command(ingest))
    command(tables)
    query = command(sql)
    query.add_argument("--catalog", default=DEFAULT_CATALOG)
    query.add_argument(
        "--table",
        action="append",
        required=True,
        metavar="SCHEMA.TABLE",
        help="a table to declare",
    )
    query.add_argument("query")
    command(verify)
    for upkeep in (compact, rollback):
        command(upkeep, has_result=False).add_argument(
            "table_path", help="such as delta/PORTAL/DATASET_ID"
        )
    _add_dataset_arguments(command(undo))
    command(retention)
    command(plans, on_lake=False, has_result=False)
    plan = command(run, on_lake=False)
    plan.add_argument("plan", choices=PLANS, metavar="PLAN")
    plan.add_argument("--data-dir", required=True, help="folder of the input tables")
    plan.add_argument(
        "--root",
        help="lake for a plan that writes; by default a new one in spark.checkpoint.dir",
    )
    return parser


def _add_dataset_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--portal", required=True, help="host name of the portal")
    parser.add_argument("dataset_ids", nargs="+", metavar="DATASET_ID")


def _add_ingest_arguments(parser: argparse.ArgumentParser) -> None:
    def option(name: str, default: object, purpose: str, **more: object) -> None:
        parser.add_argument(
            name,
            type=type(default),
            default=default,
            help=f"{purpose} (%(default)s)",
            **more,
        )

    parser.epilog = f"The portal's access token is read from {TOKEN_VARIABLE}."
    _add_dataset_arguments(parser)
    parser.add_argument(
        "--type",
        type=_pair,
        action="append",
        default=[],
        metavar="FIELD=TYPE",
        help="set a type",
    )
    parser.add_argument(
        "--only-changed",
        action="store_true",
        help="skip datasets not updated since their last load",
    )
    parser.add_argument(
        "--resume-as",
        metavar="NAME",
        help="keep the pages, so that a rerun fetches only the rest",
    )
    option("--catalog", DEFAULT_CATALOG, "catalog to register the tables in")
    option("--schema", DEFAULT_SCHEMA, "schema to register the tables in")
    option("--page-size", INGEST_PAGING.limit, "rows per request")
    option(
        "--content-type",
        INGEST_PAGING.content_type,
        "form to request rows in",
        choices=CONTENT_TYPES,
    )
    option("--readers", INGEST_PAGING.readers, "most requests open at a time")
    option("--timeout", float(PortalClient.timeout), "seconds to wait for an answer")
    option("--attempts", PortalClient.attempts, "times to try each request")
    option(
        "--format",
        "parquet",
        "table format; delta needs the Delta Lake connector",
        choices=("parquet", "delta"),
    )
    option(
        "--on-fault",
        "fail",
        "whether a faulty row fails its dataset",
        choices=("fail", "quarantine"),
    )
    option(
        "--min-rows-per-group",
        DEFAULT_LAYOUT.min_rows_per_group,
        "rows that a row group should have",
    )
    option(
        "--max-rows-per-group",
        DEFAULT_LAYOUT.max_rows_per_group,
        "rows that a row group may have",
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _lake(args: argparse.Namespace) -> Lake:
    return Lake(_create_session(args), args.root)


def _write_or_show(
    result: DataFrame, args: argparse.Namespace, truncate: int | bool = 80
) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=truncate)

"""Command-line interface. Run `python -m tablewash --help` for usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewash.errors import TablewashError
from tablewash.plans import delivery, intake, load
from tablewash.plans.loaded import LoadedCatalog
from tablewash.queries import (
    catalog,
    estimates,
    inspection,
    profiles,
    reports,
    review,
    scrape,
    steps,
    upkeep,
)
from tablewash.queries.inputs import read_catalog
from tablewash.session import build_session
from tablewash.sinks.folder_table import FolderTable
from tablewash.sinks.target import Target
from tablewash.streaming import activity, ingest

log = logging.getLogger(__name__)

DEFAULT_SHOW_ROWS = 20
QUERY_MODULES = (
    catalog,
    scrape,
    steps,
    profiles,
    inspection,
    review,
    upkeep,
    reports,
    estimates,
)
STREAMING_JOBS = {
    "rating-files": ingest.RatingFileLoader,
    "distinct-ratings": ingest.FeedDeduplicator,
    "pages": ingest.PageCleaner,
    "rating-counts": activity.LiveRatingCounts,
    "daily-activity": activity.DailyActivity,
    "language-volume": activity.LanguageVolume,
    "sessions": activity.RatingSessions,
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_inputs(args: argparse.Namespace) -> load.Inputs:
    return load.Inputs(args.wiki, args.metadata, args.ratings)


def _build_load_options(args: argparse.Namespace) -> load.LoadOptions:
    return load.LoadOptions(
        resolve_box_office_ranges=args.resolve_box_office_ranges,
        drop_date_conflicts=args.drop_date_conflicts,
        rating_counts=not args.no_rating_counts,
        observed_ratings=args.observed_ratings,
        json_lines=args.json_lines,
        null_markers=tuple(args.null_marker),
        film_table=args.film_table,
        rating_table=args.rating_table,
    )


def _build_target(args: argparse.Namespace) -> Target:
    jdbc_options = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    )
    return Target(args.target, jdbc_options)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    load.load_catalog(
        spark, _build_inputs(args), _build_target(args), _build_load_options(args)
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    load.reload_catalog(
        spark, _build_inputs(args), _build_target(args), _build_load_options(args)
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    remaining = load.resume_load(
        spark,
        _build_inputs(args),
        _build_target(args),
        _build_load_options(args),
        args.portions,
        args.max_portions,
    )
    log.info("%d portions left", remaining)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    options = load.LoadOptions(rating_table=args.rating_table)
    load.append_ratings(spark, args.ratings, _build_target(args), options)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    delivery.load_delivery(
        spark,
        _build_inputs(args),
        _build_target(args),
        _build_load_options(args),
        args.quarantine,
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    audit_df = delivery.audit_delivery(spark, _build_inputs(args), args.target)
    audit_df.orderBy("accepted").show(DEFAULT_SHOW_ROWS, truncate=False)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    loaded_catalog = LoadedCatalog(
        spark, _build_target(args), _build_load_options(args)
    )
    mismatches = loaded_catalog.differences_from(_build_inputs(args)).take(
        DEFAULT_SHOW_ROWS
    )
    for row in mismatches:
        log.info("%s, film %s: %d rows missing, %d too many", *row)
    if mismatches:
        raise TablewashError("The target differs from the files")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    options = load.LoadOptions(
        json_lines=args.json_lines, null_markers=tuple(args.null_marker)
    )
    intake.import_dataset(spark, _build_inputs(args), args.dataset, options)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if STREAMING_JOBS[args.job] is not activity.LanguageVolume:
        job = STREAMING_JOBS[args.job](spark, args.target)
    elif args.dataset:
        job = activity.LanguageVolume(
            spark, args.target, read_catalog(spark, args.dataset)
        )
    else:
        raise TablewashError("language-volume needs --dataset, for the catalogue")
    if args.compact:
        job.compact()
    job.run(args.inbox, args.interval)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in FolderTable(spark, args.table).obsolete_paths():
        print(path)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    results = review.check_assumptions(spark, args.dataset).collect()
    for row in results:
        log.info(
            "%s: %d of %d rows fail",
            row.expectation,
            row.failing_rows,
            row.checked_rows,
        )
    if failed_expectations := [row.expectation for row in results if not row.holds]:
        raise TablewashError(f"Too many rows fail: {', '.join(failed_expectations)}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_named_queries()[args.name]
    writes_tables = "output" in inspect.signature(query).parameters
    result_df = query(
        spark, args.dataset, **({"output": args.output} if writes_tables else {})
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.rows)


def _add_source_args(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("wiki", help="JSON files of scraped pages")
    subparser.add_argument("metadata", help="metadata CSV files")
    subparser.add_argument("ratings", help="rating CSV files")


def _add_target_args(
    subparser: argparse.ArgumentParser, database: bool = False
) -> None:
    subparser.add_argument(
        "target", help="a shared folder" + " or a JDBC URL" * database
    )
    if database:
        subparser.add_argument(
            "--jdbc-options",
            type=Path,
            help="a JSON file of options such as user and password",
        )


def _add_format_args(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--json-lines", action="store_true", help="the scrape has a page per line"
    )
    subparser.add_argument(
        "--null-marker",
        action="append",
        default=[],
        help="metadata text that means null",
    )


def _add_load_option_args(
    subparser: argparse.ArgumentParser, formats: bool = True
) -> None:
    def add_flag(name: str, help_text: str) -> None:
        subparser.add_argument(name, action="store_true", help=help_text)

    add_flag(
        "--resolve-box-office-ranges", "read takings of '$10-12 million' as 12 million"
    )
    add_flag(
        "--drop-date-conflicts", "leave out films whose release dates show a wrong link"
    )
    add_flag("--no-rating-counts", "store the films without their rating counts")
    add_flag(
        "--observed-ratings", "count every rating value that occurs, on whatever scale"
    )
    subparser.add_argument("--film-table", default=load.LoadOptions.film_table)
    subparser.add_argument("--rating-table", default=load.LoadOptions.rating_table)
    if formats:
        _add_format_args(subparser)
    else:
        subparser.set_defaults(json_lines=False, null_marker=[])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tablewash", description="Film catalogue jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable | None, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    for subparser in (
        add_command("load", _load, "create the film table and append the ratings"),
        add_command(
            "reload",
            _reload,
            "replace the rows of both tables, keeping their definitions",
        ),
        add_command(
            "verify",
            _verify,
            "fail unless the tables hold what a load of the files would give",
        ),
    ):
        _add_source_args(subparser)
        _add_target_args(subparser, database=True)
        _add_load_option_args(subparser)

    subparser = add_command(
        "resume", _resume, "load in portions, carrying on where an earlier run stopped"
    )
    _add_source_args(subparser)
    _add_target_args(subparser, database=True)
    _add_load_option_args(subparser)
    subparser.add_argument("--portions", type=int, default=16)
    subparser.add_argument("--max-portions", type=int, help="stop after this many")

    subparser = add_command("append", _append, "add rating files to the ratings table")
    subparser.add_argument("ratings", help="rating CSV files")
    _add_target_args(subparser, database=True)
    subparser.add_argument("--rating-table", default=load.LoadOptions.rating_table)

    subparser = add_command(
        "deliver", _deliver, "load raw files, putting broken ones into quarantine"
    )
    _add_source_args(subparser)
    _add_target_args(subparser, database=True)
    _add_load_option_args(subparser, formats=False)
    subparser.add_argument(
        "--quarantine", help="a folder for what is rejected, if not the target"
    )

    subparser = add_command(
        "audit", _audit, "store the rows of raw files and account for every file"
    )
    _add_source_args(subparser)
    _add_target_args(subparser)

    subparser = add_command(
        "stream", _stream, "keep a table current from the files that land in a folder"
    )
    subparser.add_argument("job", choices=STREAMING_JOBS)
    subparser.add_argument("inbox")
    _add_target_args(subparser)
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    subparser.add_argument(
        "--dataset", help="where language-volume finds the catalogue"
    )
    subparser.add_argument(
        "--compact", action="store_true", help="fold earlier batches' files first"
    )

    subparser = add_command(
        "obsolete", _obsolete, "list the subfolders that a stored table no longer needs"
    )
    subparser.add_argument("table", help="the table's folder")

    subparser = add_command(
        "import", _import, "store the three source files as a dataset for queries"
    )
    _add_source_args(subparser)
    subparser.add_argument("dataset")
    _add_format_args(subparser)

    subparser = add_command(
        "check", _check, "fail if a dataset is dirtier than the load assumes"
    )
    subparser.add_argument("dataset")

    subparser = add_command(
        "query", _query, "run a ready-made query on a dataset folder"
    )
    subparser.add_argument("name", choices=get_named_queries(), metavar="name")
    subparser.add_argument("dataset")
    subparser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    subparser.add_argument(
        "--output", help="the folder for tables that the query stores"
    )
    subparser.add_argument(
        "--rows", type=int, default=DEFAULT_SHOW_ROWS, help="how many rows to show"
    )

    add_command("queries", None, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in get_named_queries().items():
            print(f"{name:26} {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewash").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except TablewashError as error:
        log.error("%s", error)
        return 1
    return 0

"""Load, update and report on the food-delivery warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.loads import lookups, refresh
from starmart.loads.archive import archive_old_facts
from starmart.loads.delivery import deliver_warehouse
from starmart.loads.event_batches import BATCHED_USERS, append_event_batch
from starmart.loads.mart_delivery import export_marts
from starmart.loads.order_updates import ORDER_TIMES, VERSIONED_ORDERS
from starmart.loads.quarantine import QUARANTINE
from starmart.loads.reload_diff import review_reload
from starmart.loads.star_merge import merge_into_star
from starmart.loads.stars import LoadOptions, LoadReport
from starmart.loads.warehouse import EVENTS_STAR, ORDERS_STAR, SUBJECTS, Warehouse
from starmart.model.layouts import EVENTS, ORDER_UPDATES, ORDERS, REVIEWS
from starmart.model.tables import (
    DIM_CUSTOMER_ORDERS,
    DIM_RESTAURANT,
    DIM_TIME,
    DIM_USER,
    FACT_APP_EVENTS,
    FACT_ORDERS,
    FACT_REVIEWS,
    Table,
)
from starmart.operators.sentiment import (
    Scorer,
    make_lexicon_scorer,
    score_by_everyday_words,
)
from starmart.plans import marts, reports
from starmart.plans.views import publish_views, count_view_rows
from starmart.quality.constraints import ConstraintViolationError
from starmart.registry import get_all_queries
from starmart.session import create_session_builder
from starmart.sources.database import Database
from starmart.sources.exports import read_source
from starmart.sources.filesystem import Folder
from starmart.sources.outbox import earlier_exports
from starmart.sources.scratch import clear_scratch
from starmart.sources.store import TableStore
from starmart.sources.uploads import STATUS_OK, read_upload_folder
from starmart.streaming import carts, events, orders, reviews, visits
from starmart.streaming.runner import stream_raw, stream_uploads

_ORDER_TABLES = (FACT_ORDERS, DIM_RESTAURANT)


def _make_report(
    build: Callable[..., DataFrame], *tables: Table
) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: build(*warehouse.read_together(*tables))


def _latest_event_counts(warehouse: Warehouse) -> DataFrame:
    return lookups.latest_event_counts(warehouse.store(EVENTS_STAR).current())


REPORTS = {
    "orders_base": _make_report(marts.orders_base, *_ORDER_TABLES),
    "revenue_daily": _make_report(marts.revenue_daily, FACT_ORDERS),
    "revenue_by_area": _make_report(marts.revenue_by_area, *_ORDER_TABLES),
    "order_status_ratio": _make_report(marts.order_status_ratio, FACT_ORDERS),
    "distance_items_dist": _make_report(marts.distance_items_dist, FACT_ORDERS),
    "event_funnel": _make_report(marts.event_funnel, FACT_APP_EVENTS),
    "reviews_summary": _make_report(marts.reviews_summary, FACT_REVIEWS),
    "top_restaurants": _make_report(marts.top_restaurants, *_ORDER_TABLES),
    "latest_orders": _make_report(reports.latest_orders, *_ORDER_TABLES),
    "latest_daily_revenue": _make_report(reports.latest_daily_revenue, FACT_ORDERS),
    "top_areas": _make_report(reports.top_areas, *_ORDER_TABLES),
    "latest_distance_items": _make_report(reports.latest_distance_items, FACT_ORDERS),
    "latest_event_counts": _latest_event_counts,
    "restaurant_leaderboard": _make_report(
        reports.restaurant_leaderboard, *_ORDER_TABLES
    ),
}

_EVENT_STREAMS = {
    "event_funnel": events.keep_event_funnel,
    "hourly_activity": events.keep_hourly_activity,
    "user_visits": visits.keep_user_visits,
    "cart_matches": carts.keep_cart_matches,
}
STREAMS = (
    *_EVENT_STREAMS,
    "event_files",
    "reviews",
    "revenue_by_area",
    "order_updates",
)

# Tables written in append mode, keyed by store folder.
_APPENDED_TABLES = {
    ORDERS_STAR.name: (
        VERSIONED_ORDERS,
        ORDER_TIMES,
        DIM_CUSTOMER_ORDERS,
        DIM_TIME,
        QUARANTINE,
    ),
    EVENTS_STAR.name: (BATCHED_USERS, FACT_APP_EVENTS),
    "streams/event_files": (events.INGESTED_EVENTS, events.SKIPPED_FILES),
    "streams/hourly_activity": (events.COUNTED_EVENTS, events.LATE_EVENTS),
    "streams/cart_matches": (carts.CARTS, carts.MATCHES),
    "streams/reviews": (reviews.STREAMED_REVIEWS,),
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    with create_session_builder().getOrCreate() as spark:
        try:
            return run(spark, args)
        finally:
            clear_scratch(spark)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command. Return 1 if any subject or batch was not loaded, otherwise 0."""
    try:
        args.command(spark, args)
    except (refresh.RefreshIncomplete, ConstraintViolationError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    target_opts = argparse.ArgumentParser(add_help=False)
    target_opts.add_argument("--target", required=True, help="the warehouse folder")
    target_opts.add_argument(
        "--namespace", default="dw", help="the tables' catalog namespace"
    )
    scoring_opts = argparse.ArgumentParser(add_help=False)
    scoring_opts.add_argument(
        "--lexicon", help="a Parquet table of words and polarities"
    )
    load_opts = argparse.ArgumentParser(
        add_help=False, parents=[target_opts, scoring_opts]
    )
    load_opts.add_argument(
        "--staging", help="a folder for CSV copies of the cleaned tables"
    )
    load_opts.add_argument(
        "--require-users", action="store_true", help="refuse events without one"
    )
    mode = load_opts.add_mutually_exclusive_group()
    mode.add_argument(
        "--afresh", action="store_true", help="empty and redeclare the tables first"
    )
    mode.add_argument(
        "--refresh-id", help="a name under which a stopped refresh can resume"
    )
    load_opts.add_argument(
        "--attempt", type=int, default=1, help="the number of this attempt"
    )
    source_opts = argparse.ArgumentParser(add_help=False)
    for subject in SUBJECTS:
        source_opts.add_argument(
            f"--{subject.name}", metavar="SOURCE", help="CSV or *.parquet"
        )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("create", _create_warehouse, target_opts).add_argument(
        "--afresh", action="store_true"
    )
    add_command("refresh", _refresh, load_opts, source_opts)
    add_command(
        "refresh-uploads", _refresh_uploads, load_opts, output_opts
    ).add_argument("folder")
    command = add_command(
        "review-reload",
        _preview_refresh,
        target_opts,
        scoring_opts,
        source_opts,
        output_opts,
    )
    command.add_argument(
        "--report", required=True, help="a folder for the rows that differ"
    )
    command = add_command("archive", _archive, target_opts, output_opts)
    command.add_argument("archive", help="the archive's folder")
    command.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="DATE"
    )
    command = add_command("update-orders", _update_orders, target_opts)
    command.add_argument("source")
    command.add_argument(
        "--append-only", action="store_true", help="never change a stored order"
    )
    command = add_command("append-events", _append_events, target_opts)
    command.add_argument("source")
    command.add_argument("--batch", type=int, required=True)
    add_command("publish-marts", _publish_marts, target_opts).add_argument(
        "--marts", default="dw_mart"
    )
    add_command("report", _report, target_opts, output_opts).add_argument(
        "name", choices=REPORTS
    )
    command = add_command("export-database", _export_database, target_opts)
    command.add_argument(
        "connection", help="a JSON file with url, and properties or schema"
    )
    command.add_argument("--subject", choices=[subject.name for subject in SUBJECTS])
    destination = add_command(
        "export-marts", _export_marts, target_opts, output_opts
    ).add_mutually_exclusive_group(required=True)
    destination.add_argument("--folder", help="each mart becomes FOLDER/current/MART")
    destination.add_argument("--connection", help="a JSON file as for export-database")
    command = add_command("stream", _stream, target_opts, scoring_opts)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("--data", required=True, help="the folder of raw tables")
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command = add_command("query", _query, output_opts)
    command.add_argument("name", choices=get_all_queries(), metavar="NAME")
    command.add_argument("--data", required=True, help="the folder of raw tables")
    add_command("compact", _compact, target_opts)
    add_command("unused-paths", _unused_paths, target_opts).add_argument(
        "--exports", nargs="*", default=[], help="staging, mart and report folders"
    )
    return parser


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and its nine tables. With --afresh, recreate them empty."""
    _warehouse(spark, args).create(afresh=args.afresh)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of each subject whose source is given."""
    sources = _sources(args)
    warehouse = _warehouse(spark, args)
    options = _load_options(spark, args)
    _report_load_results(
        spark,
        refresh.refresh_warehouse(warehouse, sources, options, _refresh_run(args)),
    )


def _refresh_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh subjects from the valid files in an upload folder and list the skipped files."""
    warehouse = _warehouse(spark, args)
    options = _load_options(spark, args)
    uploads = read_upload_folder(spark, args.folder)
    load_reports, files = refresh.refresh_from_uploads(
        warehouse, uploads, options, _refresh_run(args)
    )
    _write_or_show(files.filter(col("status") != STATUS_OK), args)
    if not load_reports:
        raise SystemExit(f"{args.folder} holds no usable upload.")
    _report_load_results(spark, load_reports)


def _preview_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what a refresh from the given sources would add, remove and change."""
    warehouse = _warehouse(spark, args)
    _write_or_show(
        review_reload(warehouse, _sources(args), args.report, _scorer(spark, args)),
        args,
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive facts older than a cutoff date, along with the dimension rows they reference."""
    archive = Warehouse(spark, args.archive)
    _write_or_show(
        archive_old_facts(_warehouse(spark, args), archive, args.before), args
    )


def _update_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a raw Parquet table of order updates into the orders star schema."""
    updates = spark.read.schema(ORDER_UPDATES.raw_schema).parquet(args.source)
    with _warehouse(spark, args).store(ORDERS_STAR).change() as txn:
        merge_into_star(txn, updates, args.append_only)


def _append_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a numbered batch to the events star schema, skipping it if already loaded."""
    store = _warehouse(spark, args).store(EVENTS_STAR)
    batch = read_source(spark, args.source, EVENTS)
    appended = append_event_batch(store, batch, args.batch)
    log.info("batch %d %s", args.batch, "appended" if appended else "was loaded before")


def _publish_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the eight mart views and show their row counts."""
    warehouse = _warehouse(spark, args)
    warehouse.create()
    publish_views(spark, args.namespace, args.marts, (warehouse.root / "_marts").path)
    count_view_rows(spark, args.marts).show(truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a mart or report from the stored warehouse."""
    _write_or_show(REPORTS[args.name](_warehouse(spark, args)), args)


def _export_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all tables, or one subject's, to a relational database with their constraints."""
    subjects = [subject for subject in SUBJECTS if args.subject in (None, subject.name)]
    log.info(
        "delivered %s",
        deliver_warehouse(_warehouse(spark, args), _database(args), subjects),
    )


def _export_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the eight marts to a folder or relational database so they persist after the job."""
    _write_or_show(
        export_marts(_warehouse(spark, args), args.folder or _database(args)), args
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that writes to streams/JOB (the orders star schema for order_updates)."""
    warehouse = _warehouse(spark, args)
    store = TableStore(spark, (warehouse.root / "streams" / args.job).path)
    orders_store = warehouse.store(ORDERS_STAR)
    match args.job:
        case "event_files":
            query = events.ingest_event_files(
                stream_uploads(spark, args.data), store, args.every
            )
        case "reviews":
            stream = stream_raw(spark, args.data, REVIEWS)
            scorer = _scorer(spark, args)
            query = reviews.maintain_reviews_summary(stream, scorer, store, args.every)
        case "revenue_by_area":
            stream = stream_raw(spark, args.data, ORDERS)
            query = orders.maintain_revenue_by_area(
                stream, orders_store, store, args.every
            )
        case "order_updates":
            stream = stream_raw(spark, args.data, ORDER_UPDATES)
            query = orders.upsert_order_stream(
                stream, orders_store, args.every, merge_into_star
            )
        case job:
            query = _EVENT_STREAMS[job](
                stream_raw(spark, args.data, EVENTS), store, args.every
            )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered query on a folder of raw tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small folders left by appends and streams. Not safe with concurrent writers."""
    root = _warehouse(spark, args).root
    for folder, tables in _APPENDED_TABLES.items():
        store = TableStore(spark, (root / folder).path)
        if store.current().folders:
            with store.change() as txn:
                for table in tables:
                    txn.compact(table)
    _warehouse(spark, args).create()


def _unused_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders no longer referenced by any published table."""
    warehouse = _warehouse(spark, args)
    stores = [warehouse.store(subject) for subject in SUBJECTS]
    streams_dir = warehouse.root / "streams"
    stores += [
        TableStore(spark, (streams_dir / name).path) for name in streams_dir.names()
    ]
    paths = [path for store in stores for path in store.unused_paths()]
    paths += [
        path
        for folder in args.exports
        for path in earlier_exports(Folder(spark, folder))
    ]
    print(*paths, sep="\n")


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.namespace)


def _sources(args: argparse.Namespace) -> dict[str, str]:
    sources = {s.name: getattr(args, s.name) for s in SUBJECTS if getattr(args, s.name)}
    if not sources:
        raise SystemExit("Give the source of at least one subject.")
    return sources


def _database(args: argparse.Namespace) -> Database:
    return Database(**json.loads(Path(args.connection).read_text()))


def _scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.lexicon:
        return make_lexicon_scorer(spark.read.parquet(args.lexicon))
    return score_by_everyday_words


def _load_options(spark: SparkSession, args: argparse.Namespace) -> LoadOptions:
    not_null = {DIM_USER.name: ["user_id"]} if args.require_users else None
    return LoadOptions(args.staging, _scorer(spark, args), not_null, args.afresh)


def _refresh_run(args: argparse.Namespace) -> refresh.Run | None:
    return refresh.Run(args.refresh_id, args.attempt) if args.refresh_id else None


def _report_load_results(
    spark: SparkSession, load_reports: Sequence[LoadReport]
) -> None:
    refresh.load_audit(spark, load_reports).show(truncate=False)
    refresh.raise_unless_loaded(load_reports)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=60)

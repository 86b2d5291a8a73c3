"""Command-line interface. ``list`` and ``run`` work on a folder of tables; other commands use deployment settings."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roostcast.functions.clock import DAY, EPOCH
from roostcast.jobs.compaction import CompactedLake
from roostcast.jobs.flow import WeatherPipeline, republish_updates
from roostcast.jobs.producer import Producer, make_live_poller
from roostcast.jobs.recovery import LakeRebuild, StoreRepair
from roostcast.jobs.snapshot import summarise, take_snapshot
from roostcast.operators.polls import MAX_ATTEMPTS
from roostcast.plans.catalog import PLANS
from roostcast.schemas import (
    AGGREGATE_TOPIC,
    RAW_TOPIC,
    RESPONSE_SCHEMA,
    STATION_SCHEMA,
    TOPICS,
)
from roostcast.session import build_session
from roostcast.settings import Settings
from roostcast.sources.folders import Folder
from roostcast.sources.service import HttpTransport, WeatherService
from roostcast.sources.store import AGGREGATES, READINGS
from roostcast.sources.tables import VersionedTable, export_csv
from roostcast.streaming.averages import MovingAverages, UpdateFeed, WindowPublisher
from roostcast.streaming.backlog import with_bounded_batches
from roostcast.streaming.changes import NewObservations, StatusChanges
from roostcast.streaming.consumers import run_concurrently
from roostcast.streaming.dashboard import (
    BufferCounts,
    CurrentConditions,
    Dashboard,
    RecentReadings,
    RecentWindows,
)
from roostcast.streaming.grace import GraceWindows
from roostcast.streaming.job import REFRESH_INTERVAL, StreamJob
from roostcast.streaming.joining import StartingOffsetsJob
from roostcast.streaming.lake_sink import LakeSink
from roostcast.streaming.loader import Loader
from roostcast.streaming.sessions import PollSessions
from roostcast.streaming.tail import Tail
from roostcast.streaming.typed import TypedReadings
from roostcast.streaming.upserts import CurrentObservations, FinalWindows

# Streaming jobs that maintain their own result table, which ``show`` prints.
VIEWS = {
    "dashboard": Dashboard,
    "current_conditions": CurrentConditions,
    "recent_readings": RecentReadings,
    "recent_windows": RecentWindows,
    "buffer_counts": BufferCounts,
    "typed_readings": TypedReadings,
    "moving_averages": MovingAverages,
    "grace_windows": GraceWindows,
    "update_feed": UpdateFeed,
    "new_observations": NewObservations,
    "status_changes": StatusChanges,
    "poll_sessions": PollSessions,
    "final_windows": FinalWindows,
    "current_observations": CurrentObservations,
}
SEEDS = {"final_windows": AGGREGATES, "current_observations": READINGS}
WITH_GRACE = ("moving_averages", "grace_windows", "new_observations")
GROUPS = {"consumers": ("loader", "raw_lake", "aggregate_lake")}
JOBS = ("averages", *GROUPS["consumers"], "tail", *VIEWS)


def list_plans(_: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in PLANS.items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def run_plan(args: argparse.Namespace) -> None:
    """Run one plan on a folder of tables."""
    plan = PLANS[args.plan]
    parameters = inspect.signature(plan).parameters
    options = {"work_dir": args.work} if "work_dir" in parameters else {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        parse = name in parameters and {
            date: date.fromisoformat,
            datetime: _parse_timestamp,
        }.get(parameters[name].annotation)
        if not parse:
            raise SystemExit(f"{args.plan} has no date or time called {name}")
        options[name] = parse(text)
    _show_or_export(plan(build_session(), args.data, **options), args.plan, args)


def produce(args: argparse.Namespace) -> None:
    """Poll the weather service for every station and publish the readings."""
    spark, settings = _init_session_and_settings()
    if args.every:
        run_concurrently(
            {"producer": _build_producer(spark, settings, args)},
            settings.log(spark),
            args.every,
        )
    else:
        _build_producer(spark, settings, args).run(settings.log(spark), args.label)


def flow(args: argparse.Namespace) -> None:
    """Run every stage: the producer, the 5-minute averages, both lake sinks and the loader."""
    spark, settings = _init_session_and_settings()
    producer = _build_producer(spark, settings, args)
    log = settings.log(spark)
    pipeline = WeatherPipeline(
        settings.jobs(spark),
        producer,
        log,
        settings.store(spark),
        settings.lake(spark),
        args.grace,
    )
    if args.every:
        pipeline.run_every(args.every)
    else:
        pipeline.run_once(args.label)


def stream(args: argparse.Namespace) -> None:
    """Run streaming jobs concurrently, each from its own checkpoint."""
    spark, settings = _init_session_and_settings()
    job_names = [
        name
        for job_or_group in args.jobs
        for name in GROUPS.get(job_or_group, [job_or_group])
    ]
    jobs = {name: _build_stream_job(name, spark, settings, args) for name in job_names}
    if not settings.kafka_servers:
        jobs = {
            name: StartingOffsetsJob(with_bounded_batches(job), args.start)
            for name, job in jobs.items()
        }
    run_concurrently(
        jobs, settings.log(spark, args.start), None if args.catch_up else args.every
    )


def show(args: argparse.Namespace) -> None:
    """Print or export a streaming job's result table."""
    spark, settings = _init_session_and_settings()
    job = VIEWS[args.view](settings.jobs(spark) / args.view)
    if isinstance(job, Dashboard):
        for name, view in job.views()._asdict().items():
            _show_or_export(view, name, args)
    else:
        _show_or_export(
            job.for_display() if isinstance(job, RecentWindows) else job.result(),
            args.view,
            args,
        )


def list_superseded(args: argparse.Namespace) -> None:
    """Print the paths of a job's superseded state versions so that a retention job can expire them."""
    spark, settings = _init_session_and_settings()
    job_attrs = vars(VIEWS[args.view](settings.jobs(spark) / args.view)).values()
    for table in (
        attr
        for attr in job_attrs
        if isinstance(attr, VersionedTable) and not attr.partition_by
    ):
        for version in table.superseded():
            print(version.path)


def query_lake(args: argparse.Namespace) -> None:
    """Register the lake tables, in full or for a range of hours, and optionally run a SQL statement on them."""
    spark, settings = _init_session_and_settings()
    for topic in TOPICS:
        if args.hours:
            settings.lake(spark).project(topic, *args.hours)
        else:
            settings.lake(spark).register(topic, args.database)
            spark.catalog.setCurrentDatabase(args.database)
    if args.sql:
        _show_or_export(spark.sql(args.sql), "query", args)


def compact(args: argparse.Namespace) -> None:
    """Compact a date range of the raw lake into Parquet."""
    spark, settings = _init_session_and_settings()
    first_day, last_day = (
        datetime.combine(day, time(), UTC)
        for day in (args.first_day, args.last_day or args.first_day)
    )
    lines_df = settings.lake(spark).lines_between(RAW_TOPIC, first_day, last_day + DAY)
    compacted_lake = CompactedLake(settings.jobs(spark) / "compacted_lake")
    compacted_lake.compact(lines_df)
    _show_or_export(compacted_lake.account(lines_df), "compaction", args)


def refill(args: argparse.Namespace) -> None:
    """Republish the stored window updates to the aggregate topic."""
    spark, settings = _init_session_and_settings()
    outbox = settings.jobs(spark) / "republished" / args.label
    republish_updates(
        settings.store(spark).read(AGGREGATES), settings.log(spark), outbox, args.label
    )


def rebuild_lake(args: argparse.Namespace) -> None:
    """Backfill an empty lake from the store, or resume an earlier attempt."""
    spark, settings = _init_session_and_settings()
    rebuild = LakeRebuild(settings.jobs(spark) / "lake_rebuild", settings.lake(spark))
    rebuild.run(
        settings.store(spark).read(READINGS), settings.store(spark).read(AGGREGATES)
    )
    _show_or_export(rebuild.account(), "lake_rebuild", args)


def repair_store(args: argparse.Namespace) -> None:
    """Backfill the store with missing observations from the raw lake."""
    spark, settings = _init_session_and_settings()
    lake = settings.lake(spark)
    repair = StoreRepair(settings.jobs(spark) / "store_repair", settings.store(spark))
    repair.run(
        lake.lines_between(RAW_TOPIC, *args.hours)
        if args.hours
        else lake.lines(RAW_TOPIC)
    )
    _show_or_export(repair.repaired(), "store_repair", args)


def snapshot(args: argparse.Namespace) -> None:
    """Copy the store's tables to a folder that plans can run on."""
    spark, settings = _init_session_and_settings()
    _show_or_export(
        summarise(take_snapshot(settings.store(spark), Folder(spark, args.folder))),
        "snapshot",
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roostcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_options.add_argument(
        "--export", metavar="FOLDER", help="write the whole result there as CSV instead"
    )
    label_options = argparse.ArgumentParser(add_help=False)
    label_options.add_argument(
        "--label",
        default=uuid4().hex,
        help="name of this run; reuse it to retry the run",
    )
    grace_options = argparse.ArgumentParser(add_help=False)
    grace_options.add_argument(
        "--grace",
        type=_parse_seconds,
        metavar="SECONDS",
        help="release state that is older than this",
    )
    hours_options = argparse.ArgumentParser(add_help=False)
    hours_options.add_argument(
        "--hours",
        type=_parse_timestamp,
        nargs=2,
        metavar=("FROM", "TO"),
        help="list no other lake folders",
    )
    polling_options = argparse.ArgumentParser(add_help=False, parents=[label_options])
    polling_options.add_argument("stations", help="Parquet table of city, lat and lon")
    polling_options.add_argument(
        "--attempts", type=int, default=MAX_ATTEMPTS, choices=range(1, MAX_ATTEMPTS + 1)
    )
    mode_group = polling_options.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="repeat instead of running once",
    )
    mode_group.add_argument(
        "--responses",
        metavar="TABLE",
        help="publish these recorded calls instead of calling",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", list_plans)
    run_parser = add_command("run", run_plan, output_options)
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument("data", help="folder of the input tables")
    run_parser.add_argument(
        "--work", metavar="FOLDER", help="keep outputs and progress there"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=TIME",
        help="such as start=2025-05-01",
    )

    add_command("produce", produce, polling_options)
    add_command("flow", flow, polling_options, grace_options)
    stream_parser = add_command("stream", stream, grace_options)
    stream_parser.add_argument("jobs", nargs="+", choices=[*GROUPS, *JOBS])
    stream_parser.add_argument(
        "--every", type=_parse_seconds, default=REFRESH_INTERVAL, metavar="SECONDS"
    )
    stream_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once everything so far is processed",
    )
    stream_parser.add_argument(
        "--start",
        type=_parse_start_position,
        default="earliest",
        help="earliest, latest or an ISO time",
    )
    add_command("show", show, output_options).add_argument("view", choices=VIEWS)
    add_command("superseded", list_superseded).add_argument("view", choices=VIEWS)

    lake_parser = add_command("lake", query_lake, output_options, hours_options)
    lake_parser.add_argument(
        "sql", nargs="?", help="a statement on weather_raw and weather_aggregated"
    )
    lake_parser.add_argument("--database", default="weather")
    compact_parser = add_command("compact", compact, output_options)
    compact_parser.add_argument("first_day", type=date.fromisoformat)
    compact_parser.add_argument("last_day", type=date.fromisoformat, nargs="?")
    add_command("republish", refill, label_options)
    add_command("rebuild-lake", rebuild_lake, output_options)
    add_command("repair-store", repair_store, output_options, hours_options)
    add_command("snapshot", snapshot, output_options).add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. SIGINT or SIGTERM stops its streaming queries, which resume on the next run."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        args.handler(args)
    except KeyboardInterrupt:
        for query in build_session().streams.active:
            query.stop()
        raise SystemExit("Stopped") from None


def _init_session_and_settings() -> tuple[SparkSession, Settings]:
    try:
        settings = Settings.from_environment()
    except ValueError as error:
        raise SystemExit(str(error)) from None
    return build_session(options=settings.session_options()), settings


def _build_producer(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> Producer:
    folder = settings.jobs(spark) / "producer"
    stations_df = spark.read.schema(STATION_SCHEMA).parquet(args.stations)
    if args.responses:
        return Producer(
            folder,
            stations_df,
            lambda _: spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses),
        )
    service = WeatherService(HttpTransport(settings.service_url), args.attempts)
    return Producer(
        folder,
        stations_df,
        make_live_poller(service, stations_df, folder / "responses"),
    )


def _build_stream_job(
    name: str, spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> StreamJob:
    folder = settings.jobs(spark) / name
    match name:
        case "averages":
            return WindowPublisher(folder, settings.log(spark), grace=args.grace)
        case "loader":
            return Loader(folder, settings.store(spark))
        case "raw_lake":
            return LakeSink(folder, settings.lake(spark), RAW_TOPIC)
        case "aggregate_lake":
            return LakeSink(folder, settings.lake(spark), AGGREGATE_TOPIC)
        case "tail":
            return Tail(
                folder,
                dict.fromkeys(
                    TOPICS, args.start if isinstance(args.start, datetime) else EPOCH
                ),
            )
    job = (
        VIEWS[name](folder, grace=args.grace)
        if args.grace and name in WITH_GRACE
        else VIEWS[name](folder)
    )
    if name in SEEDS:
        job.seed(settings.store(spark).read(SEEDS[name]))
    return job


def _show_or_export(df: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.export:
        print(export_csv(df, Folder(df.sparkSession, args.export), name).path)
    else:
        df.show(args.rows, truncate=False)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_start_position(text: str) -> str | datetime:
    return text if text in ("earliest", "latest") else _parse_timestamp(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

"""Rebuild or refresh the marts, or run a single job, load or stream."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import SparkSession

from martwright.jobs import LOADS, STREAMS, discover_batch_jobs
from martwright.plans.publishing import publish_marts
from martwright.plans.rebuild import rebuild_marts
from martwright.plans.refresh import refresh_marts, run_hourly_cycle
from martwright.session import build_session
from martwright.settings import DEFAULT_SETTINGS, REFRESH_WINDOW, MartSettings
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.streaming.runner import read_landing_stream


def _filter_supported_kwargs(function: Callable, **kwargs: object) -> dict[str, object]:
    """Return the `kwargs` that are not None and match a parameter of `function`."""
    params = inspect.signature(function).parameters
    return {
        name: value
        for name, value in kwargs.items()
        if name in params and value is not None
    }


def _build_settings(args: argparse.Namespace) -> MartSettings:
    return MartSettings(
        **{field.name: getattr(args, field.name) for field in fields(MartSettings)}
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.namespace:
        publish_marts(spark, args.output, args.namespace)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    built_tables = rebuild_marts(
        spark,
        args.source,
        args.output,
        args.as_of,
        force=args.force,
        settings=_build_settings(args),
    )
    _publish(spark, args)
    print("built:", ", ".join(built_tables) or "nothing, all is up to date")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh = run_hourly_cycle if args.all_tables else refresh_marts
    window = timedelta(days=args.window_days)
    refresh(spark, args.source, args.output, args.as_of, window, _build_settings(args))
    _publish(spark, args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_batch_jobs()[args.name]
    settings = _build_settings(args)
    options = _filter_supported_kwargs(
        job, output_dir=args.output, as_of=args.as_of, previous_run=args.previous
    )
    if settings != DEFAULT_SETTINGS:
        if not (
            overrides := _filter_supported_kwargs(
                job, settings=settings, proposed=settings
            )
        ):
            raise SystemExit(f"{args.name} doesn't take the marts' settings")
        options |= overrides
    result = job(spark, args.source, **options)
    if args.save:
        Table(spark, f"{args.output}/results/{args.name}").replace(result)
    else:
        result.show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    print("loaded rows:", LOADS[args.name](spark, args.files, args.output).count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_query, tables = STREAMS[args.name]
    trigger_interval = timedelta(seconds=args.every) if args.every else None
    options = _filter_supported_kwargs(
        start_query, output_dir=args.output, as_of=args.as_of, every=trigger_interval
    )
    if "listings" in inspect.signature(start_query).parameters:
        options["listings"] = Extract(spark, args.source).table("listings")
    streams = [read_landing_stream(spark, args.landing, table) for table in tables]
    start_query(*streams, **options).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name all batch jobs and say what they return")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        action: Callable, help_text: str, needs_extract: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__.lstrip("_"), help=help_text)
        command.set_defaults(action=action)
        command.add_argument(
            "--output", required=True, help="folder of the tables to write"
        )
        if needs_extract:
            command.add_argument(
                "--source", required=True, help="folder of the raw tables"
            )
            command.add_argument(
                "--as-of", required=True, help="day of the extract", **date_kwargs
            )
        return command

    rebuild = add_command(
        _rebuild, "build those of the six tables that are out of date"
    )
    rebuild.add_argument(
        "--force", action="store_true", help="build all, even if nothing changed"
    )

    refresh = add_command(_refresh, "replace the marts' trailing window")
    refresh.add_argument("--window-days", type=int, default=REFRESH_WINDOW.days)
    refresh.add_argument(
        "--all-tables", action="store_true", help="then write the other four"
    )

    publish = add_command(
        _publish, "name the stored tables in the catalog", needs_extract=False
    )
    for subparser in (rebuild, refresh, publish):
        subparser.add_argument(
            "--namespace", required=subparser is publish, help="where to publish them"
        )

    run = add_command(_run, "run one batch job and show its result")
    for subparser in (rebuild, refresh, run):
        for field in fields(MartSettings):
            option = "--" + field.name.replace("_", "-")
            subparser.add_argument(
                option, type=field.type, default=field.default, help="%(default)s"
            )
    run.add_argument("name", choices=discover_batch_jobs(), metavar="JOB")
    run.add_argument(
        "--previous",
        help="day of the run before, for incremental tables",
        **date_kwargs,
    )
    run.add_argument(
        "--save", action="store_true", help="store the result in OUTPUT/results/JOB"
    )

    load = add_command(_load, "load raw files into a table", needs_extract=False)
    load.add_argument("name", choices=LOADS)
    load.add_argument(
        "--files", required=True, help="folder of the CSV or JSON lines files"
    )

    stream = add_command(_stream, "start or resume a stream")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder with a sub-folder per raw table"
    )
    stream.add_argument(
        "--every", type=float, help="seconds between batches; else stop when done"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        jobs = discover_batch_jobs().items()
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
            )
        )
    else:
        args.action(build_session(f"martwright {args.command}"), args)

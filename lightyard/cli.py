"""Command-line interface. See ``python -m lightyard --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lightyard import jobs
from lightyard.feeds import FEEDS, Feed
from lightyard.operators.messages import TOPICS, with_default_key
from lightyard.session import build_session
from lightyard.sinks.history import History
from lightyard.sinks.jdbc import JdbcHistory
from lightyard.sinks.tables import write_table
from lightyard.sinks.topics import FolderTopics, KafkaTopics
from lightyard.sources.kafka import stream_kafka
from lightyard.sources.tables import read_table, stream_table
from lightyard.streaming import spectra, switches, traffic
from lightyard.streaming.base import UNTIL_CAUGHT_UP, Trigger, await_all
from lightyard.streaming.consumer import (
    parquet_target,
    quarantine_table,
    start_consumer,
)
from lightyard.streaming.producer import HEADERS, Producer

# Maps each telemetry monitor's name to its class and the reference table it requires, if any.
_MONITORS = {
    "current_cross_connects": (switches.CurrentCrossConnects, None),
    "connection_changes": (switches.ConnectionChanges, None),
    "drift_alerts": (switches.DriftAlerts, "connection_state"),
    "resend_filter": (traffic.ResendFilter, None),
    "silence_alerts": (traffic.SilenceAlerts, None),
    "poll_rounds": (traffic.PollRounds, "devices"),
    "topic_health": (traffic.TopicHealth, None),
    "attenuation_windows": (spectra.AttenuationWindows, None),
    "spectrum_anomalies": (spectra.SpectrumAnomalies, "wss_profile"),
}
_JDBC_LOGIN = {"user": "LIGHTYARD_JDBC_USER", "password": "LIGHTYARD_JDBC_PASSWORD"}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the modules in :mod:`lightyard.jobs`, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
        if not module_info.ispkg
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except FileExistsError as exc:
        raise SystemExit(
            f"{exc} exists and is not replaced. Choose another --out."
        ) from None
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lightyard")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folders of the fleet's tables, with commas"
    )
    run.add_argument(
        "--options", type=json.loads, default={}, help="the job's parameters, as JSON"
    )
    run.add_argument(
        "--files", help="folder of raw configs, plans or logs, for jobs that load them"
    )
    run.add_argument(
        "--out", help="folder for the tables that the job writes, or for its result"
    )

    produce = add_command("produce", _produce)
    consume = add_command("consume", _consume)
    watch = add_command("watch", _watch)
    produce.add_argument(
        "--data", required=True, help="folder of poll_responses and devices"
    )
    consume.add_argument(
        "--jdbc-url", help="database for the history, in place of Parquet"
    )
    consume.add_argument(
        "--jdbc-connections", type=int, default=8, help="tasks that load a batch"
    )
    consume.add_argument(
        "--dead-letters",
        action="store_true",
        help="set failed batches aside instead of stopping",
    )
    watch.add_argument("monitor", choices=_MONITORS)
    watch.add_argument(
        "--data", help="folder of the fleet's tables, for monitors that need one"
    )
    for reader in (consume, watch):
        reader.add_argument(
            "--default-device", type=int, help="device of messages without a key"
        )
    for streaming in (produce, consume, watch):
        transport_group = streaming.add_mutually_exclusive_group(required=True)
        transport_group.add_argument("--brokers", help="Kafka bootstrap servers")
        transport_group.add_argument("--topics", help="folder that stands in for Kafka")
        streaming.add_argument(
            "--out", required=True, help="folder for checkpoints and tables"
        )
        streaming.add_argument(
            "--every",
            help="keep running with this trigger, e.g. '5 seconds'; else stop when done",
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job and show its first rows."""
    job = discover_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    if arguments.files and "files_dir" not in job_params:
        raise SystemExit(f"{arguments.job} does not read raw files")
    if unknown := set(arguments.options) - set(job_params):
        raise SystemExit(
            f"{arguments.job} has no parameter {', '.join(sorted(unknown))}"
        )
    dir_options = {"out_dir": arguments.out, "files_dir": arguments.files}
    options = {name: path for name, path in dir_options.items() if name in job_params}
    result = job(build_session(), arguments.data, **options | arguments.options)
    if arguments.out and "out_dir" not in job_params:
        result = write_table(result, f"{arguments.out}/{arguments.job}")
    result.show(truncate=60)


def _produce(arguments: argparse.Namespace) -> None:
    """Publish captured device responses as telemetry."""
    spark = build_session()
    if arguments.brokers:
        topics = KafkaTopics(arguments.brokers)
    else:
        topics = FolderTopics(spark, arguments.topics, HEADERS)
    producer = Producer(
        spark, arguments.out, read_table(spark, arguments.data, "devices"), topics
    )
    responses = stream_table(spark, arguments.data, "poll_responses")
    await_all([producer.start(responses, _build_trigger(arguments))])


def _consume(arguments: argparse.Namespace) -> None:
    """Append both telemetry topics to their history tables."""
    spark = build_session()

    def build_target(feed: Feed) -> History:
        if not arguments.jdbc_url:
            return parquet_target(spark, arguments.out, feed)
        credentials = {
            key: os.environ[name]
            for key, name in _JDBC_LOGIN.items()
            if name in os.environ
        }
        quarantine = quarantine_table(spark, arguments.out, feed)
        url = arguments.jdbc_url
        connections = arguments.jdbc_connections
        return JdbcHistory(
            spark,
            url,
            feed,
            quarantine,
            properties=credentials,
            connections=connections,
        )

    queries = []
    for feed in FEEDS:
        queries += start_consumer(
            _read_telemetry(spark, arguments, [feed.topic]),
            [build_target(feed)],
            arguments.out,
            _build_trigger(arguments),
            stop_on_error=not arguments.dead_letters,
        )
    await_all(queries)


def _watch(arguments: argparse.Namespace) -> None:
    """Run a monitor on the telemetry topics."""
    monitor_cls, table = _MONITORS[arguments.monitor]
    if table and not arguments.data:
        raise SystemExit(f"{arguments.monitor} needs --data for the table {table}")
    spark = build_session()
    tables = [read_table(spark, arguments.data, table)] if table else []
    monitor = monitor_cls(spark, arguments.out, *tables)
    telemetry = _read_telemetry(spark, arguments, monitor.topics or TOPICS)
    await_all([monitor.start(telemetry, _build_trigger(arguments))])
    monitor.read().show(truncate=60)


def _read_telemetry(
    spark: SparkSession, arguments: argparse.Namespace, topics: Sequence[str]
) -> DataFrame:
    if arguments.brokers:
        telemetry = stream_kafka(spark, arguments.brokers, topics)
    else:
        telemetry = FolderTopics(spark, arguments.topics).stream()
    if arguments.default_device is None:
        return telemetry
    return with_default_key(telemetry, arguments.default_device)


def _build_trigger(arguments: argparse.Namespace) -> Trigger:
    return {"processingTime": arguments.every} if arguments.every else UNTIL_CAUGHT_UP

"""Run the library's jobs from the command line: ``python -m shardlog --help``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import signal
import threading
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shardlog.functions.times import MINUTE
from shardlog.operators.packing import BatchLimits
from shardlog.operators.transform import Transform, tag_by_length, tag_by_series
from shardlog.plans.archive import RecordArchive
from shardlog.plans.consumer import Consumer
from shardlog.plans.documents import export_log_documents
from shardlog.plans.ingest import ingest_logs, get_log_tables, reprocess_quarantine
from shardlog.plans.records import store_action_records
from shardlog.plans.routing import route_logs
from shardlog.queries.catalog import QUERIES
from shardlog.session import create_session
from shardlog.sinks.batch_sinks import FolderSink, Sink
from shardlog.sinks.checkpoints import CheckpointTable
from shardlog.sinks.tables import build_load_name
from shardlog.sources.actions import read_action_lines
from shardlog.sources.records import read_records
from shardlog.sources.tables import read_files, stream_files
from shardlog.streaming.consumer import PositionConsumer, start_batch_consumer
from shardlog.streaming.ingest import start_export, start_ingest, start_routing
from shardlog.streaming.ordered import OrderedConsumer
from shardlog.streaming.runner import Trigger, stop_in_order
from shardlog.streaming.sender import StreamSender
from shardlog.streaming.tail import READ_RATE, LiveTail


def _read_record_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_records(spark, options.source, options.format, stream=True)


def _build_trigger(options: argparse.Namespace) -> Trigger:
    return (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )


def _stop_on_sigterm(query: StreamingQuery) -> StreamingQuery:
    """Register a SIGTERM handler that stops the query gracefully."""
    signal.signal(
        signal.SIGTERM,
        lambda *_: threading.Thread(target=stop_in_order, args=[query]).start(),
    )
    return query


def _resolve_transform(options: argparse.Namespace) -> Transform:
    builtin_transforms = {
        "length": tag_by_length,
        "series": tag_by_series(options.year),
    }
    return builtin_transforms.get(options.transform) or pkgutil.resolve_name(
        options.transform
    )


def _build_checkpoint_table(
    spark: SparkSession, options: argparse.Namespace
) -> CheckpointTable | None:
    if not (options.checkpoints or options.leases):
        return None
    table = CheckpointTable(
        spark, options.checkpoints or f"{options.output}/checkpoints"
    )
    return (
        table.seeded(read_files(spark, options.leases, "shard_leases"))
        if options.leases
        else table
    )


def _sink(spark: SparkSession, options: argparse.Namespace) -> Sink:
    return (
        pkgutil.resolve_name(options.sink)()
        if options.sink
        else FolderSink(spark, f"{options.output}/sink")
    )


def _limits(options: argparse.Namespace, idle_timeout: timedelta | None) -> BatchLimits:
    return BatchLimits(
        options.max_count,
        options.max_bytes,
        BatchLimits.idle if idle_timeout is None else idle_timeout,
    )


def _build_consumer(
    spark: SparkSession,
    options: argparse.Namespace,
    idle_timeout: timedelta | None = None,
) -> Consumer:
    sink = _sink(spark, options)
    limits = _limits(options, idle_timeout)
    transform = _resolve_transform(options)
    checkpoints = _build_checkpoint_table(spark, options)
    return Consumer(
        spark,
        options.output,
        transform,
        sink,
        limits,
        options.in_order,
        checkpoints,
        options.strict,
    )


def _checkpoint_period(options: argparse.Namespace) -> timedelta:
    return MINUTE if options.checkpoint_every is None else options.checkpoint_every


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a folder of records into a log table and a quarantine."""
    ingest_logs(
        spark, options.source, options.output, options.env, options.year, options.format
    )


def _reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Unpack a quarantine's rows further, and move what then decodes into the log table."""
    reprocess_quarantine(
        get_log_tables(spark, options.output), options.env, options.year
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a folder of records into JSON log documents for a search index."""
    export_log_documents(
        spark, options.source, options.output, options.env, options.year, options.format
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Gather folders of JSON records into one archive, and report every unreadable line."""
    RecordArchive(spark, options.archive, options.quarantine).load(*options.sources)


def _ingest_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a log table up to date with a growing folder of records."""
    records = _read_record_stream(spark, options)
    trigger = _build_trigger(options)
    query = start_ingest(
        records, options.output, options.env, options.year, options.horizon, trigger
    )
    _stop_on_sigterm(query).awaitTermination()


def _route(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a folder of records into the four route tables."""
    route_logs(spark, options.source, options.output, options.year, options.format)


def _route_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the four route tables up to date with a growing folder of records."""
    query = start_routing(
        _read_record_stream(spark, options),
        options.output,
        options.year,
        _build_trigger(options),
    )
    _stop_on_sigterm(query).awaitTermination()


def _export_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep exporting a growing folder of records as JSON log documents."""
    query = start_export(
        _read_record_stream(spark, options),
        options.output,
        options.env,
        options.year,
        _build_trigger(options),
    )
    _stop_on_sigterm(query).awaitTermination()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Transform, batch and deliver a folder of records once."""
    _build_consumer(spark, options).backfill(options.source, options.format)


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Transform, batch and deliver a growing folder of records, resuming where it stopped."""
    consumer = _build_consumer(spark, options, options.idle)
    records = _read_record_stream(spark, options)
    if (
        options.idle is None
        and options.checkpoint_every is None
        and not options.wall_clock
    ):
        _stop_on_sigterm(
            start_batch_consumer(
                records, consumer, _build_trigger(options), options.once
            )
        ).awaitTermination()
        return
    ordered_consumer = OrderedConsumer(
        consumer, _checkpoint_period(options), options.wall_clock
    )
    trigger = (
        None if options.wall_clock and not options.every else _build_trigger(options)
    )
    _stop_on_sigterm(ordered_consumer.start(records, trigger)).awaitTermination()
    ordered_consumer.drain()


def _send(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deliver a growing folder of tagged messages, each batch when it is full or idle in real time."""
    sender = StreamSender(
        spark, options.output, _sink(spark, options), _limits(options, options.idle)
    )
    _stop_on_sigterm(
        sender.start(stream_files(spark, options.source, "tagged_messages"))
    ).awaitTermination()
    sender.drain()


def _tail(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deliver only new records, at a bounded rate, in batches that wait until full or idle."""
    tail = LiveTail(
        _build_consumer(spark, options, options.idle),
        options.records_per_second,
        _checkpoint_period(options),
    )
    history = read_records(spark, options.source, options.format)
    _stop_on_sigterm(
        tail.follow(_read_record_stream(spark, options), history)
    ).awaitTermination()
    tail.drain()


def _positions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep each shard's largest position in a checkpoint table."""
    query = PositionConsumer(spark, options.output).start(
        _read_record_stream(spark, options), _build_trigger(options)
    )
    _stop_on_sigterm(query).awaitTermination()


def _actions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a fetcher's JSON action lines into records, and print the path from which other jobs read them."""
    lines = read_action_lines(spark, options.source)
    print(
        store_action_records(
            lines, options.output, build_load_name(spark, options.source)
        ).pattern("records")
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of captured tables."""
    result_df = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    io_args, decode_args, log_args, stream_args, sink_args, flush_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    io_args.add_argument("source", help="folder of records")
    io_args.add_argument("output", help="folder for the job's tables and progress")
    io_args.add_argument("--format", choices=["parquet", "json"], default="parquet")
    log_args.add_argument(
        "--env", default="production", help="deployment that the logs are labelled with"
    )
    decode_args.add_argument(
        "--year",
        type=int,
        help="year of yearless syslog times (default: the current one)",
    )
    stream_args.add_argument(
        "--every",
        help="trigger interval, such as '10 seconds' (default: catch up and stop)",
    )
    sink_args.add_argument(
        "--sink",
        help="module:factory of a Sink (default: Parquet files under OUTPUT/sink)",
    )
    sink_args.add_argument("--max-count", type=int, default=BatchLimits.max_count)
    sink_args.add_argument("--max-bytes", type=int, default=BatchLimits.max_bytes)
    delivery_args = argparse.ArgumentParser(add_help=False, parents=[sink_args])
    delivery_args.add_argument(
        "--transform", default="series", help="'series', 'length' or module:function"
    )
    delivery_args.add_argument(
        "--in-order",
        action="store_true",
        help="send a shard's batches of one tag in turn",
    )
    delivery_args.add_argument(
        "--strict",
        action="store_true",
        help="stop on a bad record (default: dead-letter it)",
    )
    delivery_args.add_argument(
        "--checkpoints", help="checkpoint table to start after and to move forward"
    )
    delivery_args.add_argument(
        "--leases",
        help="Parquet table of leases, of which a new checkpoint table is a copy",
    )
    flush_group = flush_args.add_argument_group(
        "open batches", "With either option, batches stay open until full or idle."
    )
    flush_group.add_argument(
        "--idle-seconds",
        dest="idle",
        type=_parse_seconds,
        help="when a batch is idle (default: 10)",
    )
    flush_group.add_argument(
        "--checkpoint-seconds",
        dest="checkpoint_every",
        type=_parse_seconds,
        help="period (default: 60)",
    )

    parser = argparse.ArgumentParser(prog="shardlog")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new folder for the result (default: print its first rows)"
    )
    actions = add_command("actions", _actions)
    actions.add_argument(
        "source", help="folder with a shard_id=<id> folder of text files per shard"
    )
    actions.add_argument("output", help="folder for the records and the quarantine")
    add_command("ingest", _ingest, io_args, decode_args, log_args)
    reprocess = add_command("reprocess", _reprocess, decode_args, log_args)
    reprocess.add_argument(
        "output", help="folder of the log table and the quarantine that ingest wrote"
    )
    add_command("export", _export, io_args, decode_args, log_args)
    archive = add_command("archive", _archive)
    archive.add_argument("sources", nargs="+", help="folders of JSON records")
    archive.add_argument("archive", help="folder for the records")
    archive.add_argument("quarantine", help="folder for the unreadable lines")
    ingest_stream = add_command(
        "ingest-stream", _ingest_stream, io_args, decode_args, log_args, stream_args
    )
    ingest_stream.add_argument(
        "--horizon",
        help="how long Spark's state drops repeats, which spares the ledger",
    )
    add_command("route", _route, io_args, decode_args)
    add_command("route-stream", _route_stream, io_args, decode_args, stream_args)
    add_command(
        "export-stream", _export_stream, io_args, decode_args, log_args, stream_args
    )
    add_command("backfill", _backfill, io_args, decode_args, delivery_args)
    consume = add_command(
        "consume",
        _consume,
        io_args,
        decode_args,
        delivery_args,
        flush_args,
        stream_args,
    )
    consume.add_argument(
        "--once",
        action="store_true",
        help="skip a record that comes again in a later micro-batch",
    )
    consume.add_argument(
        "--wall-clock",
        action="store_true",
        help="keep running, and send idle batches by real time",
    )
    send = add_command("send", _send, sink_args)
    send.add_argument("source", help="Parquet folder of tagged messages")
    send.add_argument("output", help="folder for the job's tables and progress")
    send.add_argument(
        "--idle-seconds",
        dest="idle",
        type=_parse_seconds,
        help="when a batch is idle (default: 10)",
    )
    tail = add_command("tail", _tail, io_args, decode_args, delivery_args, flush_args)
    tail.add_argument(
        "--records-per-second", type=int, default=READ_RATE, help="per shard"
    )
    add_command("positions", _positions, io_args, stream_args)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
    else:
        options.run(create_session(), options)

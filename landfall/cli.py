"""Command-line interface: ``python -m landfall <job> --help``.

The master, catalog and file systems are Spark session settings; set them with ``spark-submit``.
"""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.csv_files import MATCH_BY_NAME, MATCH_BY_POSITION, MATCH_EXACT
from landfall.operators.decode import FAILFAST, PERMISSIVE
from landfall.operators.events import render_event
from landfall.sources.landing import LandingFolder, infer_schema_from_sample
from landfall.sources.object_store import FolderStore
from landfall.sources.registry import fetch_subject, read_subject
from landfall.sources.topics import (
    EARLIEST,
    LATEST,
    ArchivedTopic,
    KafkaTopic,
    StartingPosition,
)
from landfall.streaming import events, exports, landing, notices, sync, topics
from landfall.streaming.control import CATCH_UP, run_with_restarts


def parse_start(text: str) -> StartingPosition:
    """Parse ``earliest``, ``latest``, an ISO timestamp, or partition offsets like ``{"0": 17}``."""
    if text in (EARLIEST, LATEST):
        return text
    if text.startswith("{"):
        return {
            int(partition): offset for partition, offset in json.loads(text).items()
        }
    return datetime.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Unset options are omitted so that the job's defaults apply."""
    parser = argparse.ArgumentParser(
        prog="landfall", description="Run one ingestion job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job, *option_adders) -> argparse.ArgumentParser:
        summary = job.__doc__.partition("\n")[0].replace("``", "")
        options = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        options.set_defaults(job=job)
        for add_options in (*option_adders, _add_run_options):
            add_options(options)
        return options

    land = add_command(
        "land-topic",
        topics.land_topic,
        _add_topic_options,
        _add_registry_options,
        _add_table_options,
    )
    land.add_argument("--unframed", dest="framed", action="store_false")
    land.add_argument(
        "--version", type=int, help="pin the table to this schema version"
    )
    land.add_argument("--keep-columns", dest="add_columns", action="store_false")
    land.add_argument("--ledger", help="table for each batch's rows and offset ranges")

    preview = add_command(
        "preview-topic", topics.preview_topic, _add_topic_options, _add_registry_options
    )
    preview.add_argument("--framed", action="store_true")

    sync_topic = add_command(
        "sync-topic",
        sync.sync_topic,
        _add_topic_options,
        _add_registry_options,
        _add_table_options,
    )
    sync_topic.add_argument("--key", required=True, help="column for the message key")

    dispatch = add_command(
        "dispatch-events", events.dispatch_events, _add_topic_options
    )
    dispatch.add_argument(
        "--action",
        type=pkgutil.resolve_name,
        default=render_event,
        help="module:function",
    )
    dispatch.add_argument(
        "--retries", type=int, help="further calls after one that throws"
    )
    dispatch.add_argument(
        "--outcomes", help="table for what the action made of each event"
    )
    dispatch.add_argument("--table-format", dest="fmt")

    notification_options = (_add_topic_options, _add_store_options, _add_table_options)
    describe = add_command(
        "describe-files", notices.describe_notified_files, *notification_options
    )
    ingest_options = (*notification_options, _add_file_schema_options)
    ingest = add_command("ingest-files", notices.ingest_notified_files, *ingest_options)
    sync_files = add_command("sync-files", notices.sync_notified_files, *ingest_options)
    sync_files.add_argument("--keys", required=True, nargs="+")

    land_folder = add_command("land-folder", landing.land_folder, _add_table_options)
    land_folder.add_argument("--folder", required=True, type=LandingFolder)
    land_folder.add_argument(
        "--sample", required=True, help="a .csv or .parquet file with the schema"
    )
    land_folder.add_argument(
        "--file-format", help="csv, parquet or another format that Spark reads"
    )
    land_folder.add_argument(
        "--match", choices=[MATCH_EXACT, MATCH_BY_NAME, MATCH_BY_POSITION]
    )
    land_folder.add_argument("--timestamp-format", help="such as yyyy-MM-dd HH:mm:ss")

    export = add_command("export-documents", exports.export_documents)
    export.add_argument(
        "--source", required=True, help="a table name or a Parquet path"
    )
    export.add_argument("--target", required=True, help="folder for the JSON lines")
    export.add_argument("--columns", nargs="+")
    export.add_argument("--since", type=datetime.fromisoformat)

    for options in (land, preview):
        options.add_argument("--mode", choices=[PERMISSIVE, FAILFAST])
    for options in (land, sync_topic, dispatch):
        options.add_argument(
            "--dead-letters", required=options is dispatch, help="table name"
        )
    for options in (land, dispatch, describe, ingest, sync_files):
        options.add_argument("--group", help="consumer group")
    return parser


def _add_topic_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--topic", required=True)
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--servers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--archive", help="Parquet file or folder with the topic's messages"
    )
    options.add_argument(
        "--starting", type=parse_start, help="earliest, latest, a time or offsets"
    )
    options.add_argument("--allow-data-loss", action="store_true", default=False)


def _add_registry_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--registry", required=True, help="the registry's URL or Parquet table"
    )
    options.add_argument("--subject", help="by default <topic>-value")


def _add_store_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--base-folder", required=True)
    options.add_argument("--accept-uris", action="store_true", default=False)
    options.add_argument("--accept-folders", action="store_true", default=False)
    options.add_argument("--allowed-prefix", help="refuse names that start otherwise")


def _add_file_schema_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--schema-from", required=True, help="a file with the wanted columns"
    )
    options.add_argument("--wanted-prefix", help="pass over names that start otherwise")


def _add_table_options(options: argparse.ArgumentParser) -> None:
    defaults_to_topic_name = options.get_default("job") is topics.land_topic
    options.add_argument("--table", required=not defaults_to_topic_name)
    options.add_argument(
        "--table-format", dest="fmt", help="parquet, orc, delta or iceberg"
    )


def _add_run_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress"
    )
    trigger_group = options.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", help='time between batches, such as "10 seconds"'
    )
    trigger_group.add_argument(
        "--catch-up",
        dest="interval",
        action="store_const",
        const=CATCH_UP,
        help="work off what is there, then stop",
    )
    options.add_argument(
        "--restarts", type=int, default=0, help="failures in a row to ride out"
    )


def start_job(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the job specified by the parsed arguments, loading the current schemas."""
    job_kwargs = dict(vars(args))
    job = job_kwargs.pop("job")
    _ = job_kwargs.pop("restarts")
    if topic_name := job_kwargs.get("topic"):
        fail_on_data_loss = not job_kwargs.pop("allow_data_loss")
        if servers := job_kwargs.pop("servers", None):
            job_kwargs["topic"] = KafkaTopic(
                topic_name, servers, fail_on_data_loss=fail_on_data_loss
            )
        else:
            job_kwargs["topic"] = ArchivedTopic(
                topic_name, job_kwargs.pop("archive"), fail_on_data_loss
            )
    if registry := job_kwargs.pop("registry", None):
        subject = job_kwargs.get("subject", f"{topic_name}-value")
        if registry.startswith(("http://", "https://")):
            job_kwargs["subject"] = fetch_subject(registry, subject)
        else:
            job_kwargs["subject"] = read_subject(spark.read.parquet(registry), subject)
    if base_folder := job_kwargs.pop("base_folder", None):
        accept_flags = job_kwargs.pop("accept_uris"), job_kwargs.pop("accept_folders")
        job_kwargs["store"] = FolderStore(base_folder, *accept_flags)
    if sample_path := job_kwargs.pop("schema_from", None):
        job_kwargs["schema"] = infer_schema_from_sample(spark, sample_path)
    return job(spark, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    spark = SparkSession.builder.getOrCreate()
    run_with_restarts(lambda: start_job(spark, args), args.restarts)

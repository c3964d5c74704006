import inspect
import shlex

import pytest

from landfall.cli import build_parser, main, parse_start, start_job
from landfall.sinks.lines import read_lines
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    Producer,
    add_parquet_file,
    framed,
    make_message,
    record_schema,
    make_subject,
    utc,
)

THINGS_SUBJECT = make_subject(record_schema(id="long"))


@pytest.fixture
def registry(spark, tmp_path):
    schema = "subject string, version_no int, schema_id long, schema_text string"
    add_parquet_file(
        tmp_path,
        schema,
        [("cli-things-value", 1, 10, THINGS_SUBJECT.version().schema_text)],
        "r.parquet",
    )
    return tmp_path / "r.parquet"


def test_parse_start_accepts_latest_offsets_and_timestamp():
    texts = ["latest", '{"0": 17}', "2024-03-01T00:05Z"]
    assert list(map(parse_start, texts)) == ["latest", {0: 17}, utc(5)]


def test_ingests_topic_into_default_table_and_exports_it(spark, tmp_path, registry):
    producer = Producer(tmp_path, "cli-things")
    producer.send(make_message(0, framed(THINGS_SUBJECT, id=7)))
    for command in (
        f"land-topic --topic cli-things --archive {producer.folder} --registry {registry}",
        f"export-documents --source cli_things --target {tmp_path}/out --columns id",
    ):
        main(
            [
                *shlex.split(command),
                "--catch-up",
                "--checkpoint",
                f"{tmp_path}/{command[:4]}",
            ]
        )
    assert_same_rows(read_lines(spark, f"{tmp_path}/out"), [('{"id":7}',)])


TOPIC_ARGS = "--topic cli-things --servers broker.example:9092 --starting latest --allow-data-loss"
FILE_ARGS = (
    f"{TOPIC_ARGS} --group g --base-folder /store --allowed-prefix lake/ --table t"
)
LOAD_ARGS = (
    f"{FILE_ARGS} --schema-from REGISTRY --wanted-prefix lake/a --table-format orc"
)


@pytest.mark.parametrize(
    "command",
    [
        f"land-topic {TOPIC_ARGS} --registry REGISTRY --unframed --version 1 --ledger l --mode FAILFAST "
        "--dead-letters d --group g --table t --table-format orc",
        f"preview-topic {TOPIC_ARGS} --registry REGISTRY --subject cli-things-value --framed "
        "--mode FAILFAST",
        f"sync-topic {TOPIC_ARGS} --registry REGISTRY --key k --table t --table-format orc "
        "--dead-letters d",
        f"dispatch-events {TOPIC_ARGS} --action builtins:bool --retries 2 --outcomes o "
        "--dead-letters d --group g",
        f"describe-files {FILE_ARGS}",
        f"ingest-files {LOAD_ARGS}",
        f"sync-files {LOAD_ARGS} --keys a b",
        "land-folder --folder /in --sample s.csv --file-format csv --match name "
        "--table t --table-format orc",
        "export-documents --source t --target /out --columns a b --since 2024-03-01",
    ],
    ids=lambda command: command.split()[0],
)
def test_cli_options_match_job_signature(spark, registry, command):
    argv = shlex.split(command.replace("REGISTRY", str(registry)))
    args = build_parser().parse_args(
        [*argv, "--checkpoint", "/c", "--interval", "1 second"]
    )
    args.job = inspect.signature(args.job).bind
    assert start_job(spark, args).arguments["interval"] == "1 second"

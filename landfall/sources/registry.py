"""Load schema registry subjects and their Avro schema versions."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.avro_types import AvroType, parse_schema

REGISTRY_SCHEMA = "subject string, version_no int, schema_id bigint, schema_text string"


@dataclass(frozen=True, order=True)
class SchemaVersion:
    version_no: int
    schema_id: int
    schema_text: str

    @property
    def avro(self) -> AvroType:
        return parse_schema(self.schema_text)


@dataclass(frozen=True)
class Subject:
    """A snapshot of a subject's schema versions at job startup, oldest first."""

    name: str
    versions: tuple[SchemaVersion, ...]

    def version(self, version_no: int | None = None) -> SchemaVersion:
        """Return the requested schema version, defaulting to the latest."""
        for version in reversed(self.versions):
            if version_no in (None, version.version_no):
                return version
        raise LookupError(f"subject {self.name!r} has no version {version_no}")

    def up_to(self, version_no: int) -> Subject:
        """Return a copy containing only the versions up to and including ``version_no``."""
        return Subject(
            self.name, tuple(v for v in self.versions if v.version_no <= version_no)
        )


def read_subjects(registry_df: DataFrame) -> list[Subject]:
    """Read all subjects from a table with the ``REGISTRY_SCHEMA`` columns."""
    versions = defaultdict(set)
    for row in registry_df.select(
        "subject", "version_no", "schema_id", "schema_text"
    ).collect():
        versions[row.subject].add(SchemaVersion(*row[1:]))
    return [Subject(name, tuple(sorted(versions[name]))) for name in sorted(versions)]


def read_subject(registry_df: DataFrame, name: str) -> Subject:
    """Read a single subject from a registry table."""
    subjects = read_subjects(registry_df.filter(F.col("subject") == name))
    if not subjects:
        raise LookupError(f"the registry has no subject {name!r}")
    return subjects[0]


def fetch_subject(url: str, name: str, opener: Callable = urlopen) -> Subject:
    """Fetch a subject from the registry's REST API. Pass a custom ``opener`` to authenticate."""

    def get_json(path: str):
        endpoint = f"{url.rstrip('/')}/subjects/{quote(name, safe='')}/{path}"
        with opener(endpoint, timeout=30) as response:
            return json.load(response)

    responses = [
        get_json(f"versions/{version_no}")
        for version_no in sorted(get_json("versions"))
    ]
    return Subject(
        name,
        tuple(SchemaVersion(r["version"], r["id"], r["schema"]) for r in responses),
    )

"""File notifications: JSON messages that reference a file in an object store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.evaluation import evaluate_once
from landfall.functions.json_text import as_scalar_text, member
from landfall.operators.dead_letters import reject_where
from landfall.operators.events import parse_json_objects
from landfall.operators.joins import join_by_key
from landfall.operators.parquet_files import MISSING
from landfall.operators.sequences import apply_in_time_order, with_running_sum
from landfall.sources.topics import MESSAGE_ORDER
from landfall.storage import keeps_only_result

# JSON path to the file name within a notification.
FILE_NAME_PATH = ("body", "name")
# Matches names that could escape the base directory or be expanded as a glob.
UNSAFE_NAME_PATTERN = r"\A/|\.\.|[*?\[\]{}]"


def extract_file_name(
    messages: DataFrame, json_path: Sequence[str] = FILE_NAME_PATH
) -> DataFrame:
    """Add ``file_name``, the scalar at ``json_path`` as text, and ``reason``. Drop tombstones."""
    notifications_df = messages.filter(F.col("msg_value").isNotNull())
    parsed_df = parse_json_objects(
        notifications_df, json_path[:1], numbers_as_written=True
    )
    file_name = as_scalar_text(member(F.col("object"), *json_path))
    extracted_df = parsed_df.withColumn("file_name", evaluate_once(file_name)).drop(
        "object"
    )
    return reject_where(extracted_df, F.col("file_name").isNull(), "missing_name")


def validate_notifications(
    messages: DataFrame,
    allowed_prefix: str = "",
    to_relative_path: Callable[[Column], Column] = lambda file_name: file_name,
) -> DataFrame:
    """Apply :func:`extract_file_name` and add ``name``, the path relative to the object store.

    A notification is rejected if that path is null, unsafe or outside ``allowed_prefix``.
    """
    name = F.col("name")
    is_invalid = (
        name.isNull()
        | ~name.startswith(allowed_prefix)
        | name.rlike(UNSAFE_NAME_PATTERN)
    )
    extracted_df = extract_file_name(messages).withColumn(
        "name", to_relative_path(F.col("file_name"))
    )
    return reject_where(extracted_df, is_invalid, "refused_path")


def with_file_errors(
    notifications_df: DataFrame, paths_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Set ``reason`` on accepted notifications whose files failed, listing the paths in ``error``.

    ``paths_df`` maps each ``name`` to the ``file_path`` values to open. ``files_df`` holds the
    ``reason`` for each file that was found.
    """
    statuses_df = files_df.select("file_path", F.struct("reason").alias("_file"))
    file_error = F.when(F.col("_file").isNull(), MISSING).otherwise(
        F.col("_file.reason")
    )
    failed_df = paths_df.join(statuses_df, "file_path", "left").filter(
        file_error.isNotNull()
    )
    failed_paths = F.array_join(F.sort_array(F.collect_list("file_path")), "\n")
    errors_df = failed_df.groupBy("name").agg(
        F.min(file_error).alias("_fault"), failed_paths.alias("error")
    )
    joined_df = join_by_key(notifications_df, errors_df, ["name"], "left")
    return joined_df.withColumn("reason", F.coalesce("reason", "_fault")).drop("_fault")


@keeps_only_result
def order_notifications(messages: DataFrame) -> DataFrame:
    """Rank notifications that have a file name in chronological order for ingestion.

    ``ingest_rank`` is the rank across all partitions of a topic; ``notice_no`` is the rank per
    file name.
    """
    extracted_df = extract_file_name(messages).filter(F.col("file_name").isNotNull())
    notifications_df = extracted_df.select("topic", *MESSAGE_ORDER, "file_name")
    for rank_column, key in (("ingest_rank", "topic"), ("notice_no", "file_name")):
        add_rank = partial(with_running_sum, name=rank_column, value=F.lit(1))
        notifications_df = apply_in_time_order(
            notifications_df, [key], MESSAGE_ORDER, add_rank
        )
    return notifications_df

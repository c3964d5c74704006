"""Parse CSV files, stored one per row in ``file_text``, into typed and validated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from landfall.functions.csv_text import empty_to_null, split_fields, split_records
from landfall.functions.evaluation import evaluate_all_once, evaluate_once
from landfall.functions.strict import parse_field

# Modes for mapping CSV fields to schema columns.
MATCH_EXACT = "exact"
MATCH_BY_NAME = "name"
MATCH_BY_POSITION = "position"


def split_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``records`` and ``header`` names. ``header`` is null without any records."""
    split_df = files_df.withColumn(
        "records", evaluate_once(split_records(F.col("file_text")))
    )
    return split_df.withColumn(
        "header", evaluate_once(split_fields(F.get("records", 0)))
    )


def check_headers(
    files_df: DataFrame, schema: StructType, match: str = MATCH_EXACT
) -> DataFrame:
    """Split the files into records and validate their headers against ``schema``.

    Adds ``missing_columns``, ``dropped_columns`` and ``file_fault``, which is ``empty_file``,
    ``bad_header`` or null. Matching by name requires at least one schema column in the header;
    matching by position skips validation.
    """
    header = F.col("header")
    expected_names = F.lit(schema.names)
    empty_check = F.when(header.isNull(), "empty_file")
    errors_by_mode = {
        MATCH_EXACT: empty_check.when(header != expected_names, "bad_header"),
        MATCH_BY_NAME: empty_check.when(
            F.size(F.array_intersect(header, expected_names)) == 0, "bad_header"
        ),
        MATCH_BY_POSITION: F.lit(None).cast("string"),
    }
    if match not in errors_by_mode:
        raise ValueError(
            f"match must be one of {sorted(errors_by_mode)}, not {match!r}"
        )
    return split_files(files_df).withColumns(
        {
            "file_fault": errors_by_mode[match],
            "missing_columns": F.array_except(expected_names, header),
            "dropped_columns": F.array_except(header, expected_names),
        }
    )


def decode_csv(
    files_df: DataFrame, schema: StructType, match: str = MATCH_EXACT
) -> DataFrame:
    """Parse each file into a summary row (``record_no`` 0) and one row per data record (from 1).

    A valid record has its values in ``record``. An invalid one has its raw text in ``content`` and
    a ``reason``: ``field_count``, or ``bad_value`` with the first invalid ``column_name``. When
    matching by position, short records are padded and long ones truncated. A rejected file yields
    only its summary row, with the file error as the reason. Only the summary row has ``file``,
    which holds the ``data_records`` count, ``missing_columns`` and ``dropped_columns``. No shuffle
    is required.

    A file split into parts, each offset by ``records_before``, has a summary row per part; see
    :func:`is_continuation_part`.
    """
    passthrough_columns = files_df.drop("file_text").columns
    record_offset = _records_before(files_df)
    records_df = _split_into_fields(check_headers(files_df, schema, match), schema)
    is_data = F.col("record_no") > 0
    reason = F.col("reason")
    field_count_mismatch = F.lit(match != MATCH_BY_POSITION) & (
        F.size("fields") != F.col("width")
    )
    validated_df = _with_typed_values(records_df, schema, match).withColumn(
        "reason",
        F.when(~is_data, F.col("file_fault"))
        .when(field_count_mismatch, "field_count")
        .when(F.col("misfit").isNotNull(), "bad_value"),
    )
    parse_result = evaluate_all_once(
        F.when(is_data & reason.isNull(), F.col("values")).alias("record"),
        reason,
        F.when(reason == "bad_value", F.col("misfit")).alias("column_name"),
        F.when(reason.isNotNull(), F.col("content")).alias("content"),
    )
    file_summary = F.when(~is_data, F.col("file")).alias("file")
    record_no = (
        F.when(is_data, F.col("record_no") + record_offset)
        .otherwise(0)
        .alias("record_no")
    )
    return validated_df.select(
        *passthrough_columns, record_no, parse_result, file_summary
    )


def is_continuation_part(decoded_df: DataFrame) -> Column:
    """Return whether a :func:`decode_csv` row is the summary row of a file part after the first."""
    return (F.col("record_no") == 0) & (_records_before(decoded_df) > 0)


def _records_before(df: DataFrame) -> Column:
    return F.col("records_before") if "records_before" in df.columns else F.lit(0)


def _split_into_fields(checked_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode files into records with ``fields`` and each column's field index in ``places``."""
    record_count = (
        F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("data_records")
    )
    indices = F.transform(
        F.lit(schema.names), lambda name: F.array_position("header", name) - 1
    )
    is_parsable = F.col("file_fault").isNull() & F.col("header").isNotNull()
    files_df = checked_df.withColumns(
        {
            "width": F.size("header"),
            "places": indices.cast("array<int>"),
            "file": F.struct(record_count, "missing_columns", "dropped_columns"),
        }
    )
    raw_records = F.when(is_parsable, F.col("records")).otherwise(F.array("file_text"))
    records_df = files_df.select(
        "*", F.posexplode(raw_records).alias("record_no", "content")
    )
    fields = F.when(F.col("record_no") > 0, split_fields(F.col("content")))
    return records_df.withColumns(
        {
            "record_no": F.col("record_no").cast("bigint"),
            "fields": evaluate_once(fields),
        }
    )


def _with_typed_values(
    records_df: DataFrame, schema: StructType, match: str
) -> DataFrame:
    """Parse ``fields`` into typed ``values`` and name the first unparsable column in ``misfit``."""
    values, invalid_columns = [], []
    for index, field in enumerate(schema):
        text = empty_to_null(
            F.get("fields", F.col("places")[index] if match == MATCH_BY_NAME else index)
        )
        values.append(parse_field(text, field).alias(field.name))
        if field.dataType != StringType():
            parse_failed = text.isNotNull() & F.col("values")[field.name].isNull()
            invalid_columns.append(F.when(parse_failed, field.name))
    typed_df = records_df.withColumn("values", evaluate_once(F.struct(*values)))
    return typed_df.withColumn(
        "misfit", F.coalesce(*invalid_columns, F.lit(None).cast("string"))
    )

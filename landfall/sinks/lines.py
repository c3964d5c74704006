"""Line-delimited text output for bulk loaders.

Each batch is published atomically as a subfolder, so a loader can find completed batches without
Spark by reading every subfolder whose name doesn't start with an underscore. For a given
checkpoint, subfolder names sort in write order.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.sinks.batches import Batch
from landfall.storage import SharedPath, write_once


def publish_lines(lines: DataFrame, folder: str, batch: Batch) -> None:
    """Write a single string column to ``folder`` as UTF-8, unless the batch already exists."""
    target = SharedPath(lines.sparkSession, folder) / batch.key
    write_once(target, lambda staging_path: lines.write.text(str(staging_path)))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all published lines into a ``document`` column."""
    return spark.read.schema("document string").text(folder, recursiveFileLookup=True)

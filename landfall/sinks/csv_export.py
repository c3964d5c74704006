"""CSV export to a landing folder."""

from pyspark.sql import DataFrame

from landfall.sources.landing import LOSSLESS_CSV_OPTIONS


def export_csv(df: DataFrame, folder: str) -> None:
    """Append ``df`` to ``folder`` as CSV files with headers, readable by ``read_landing``."""
    df.write.mode("append").options(**LOSSLESS_CSV_OPTIONS).csv(folder)

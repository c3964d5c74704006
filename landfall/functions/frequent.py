"""Find frequent items in a single pass with bounded memory."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ITEMS_TRACKED = 1_000_000
MIN_SUPPORT = 40 / MAX_ITEMS_TRACKED


def frequent_items(value: Column, support: float) -> Column:
    """Aggregate frequent values into approximate ``item, count`` pairs.

    The result includes every value that occurs in at least a ``support`` fraction of the rows, and
    possibly others. The sketch tracks ``40 / support`` items, so the frequency error is less than
    ``support / 10`` regardless of row order. Null is counted as a value.
    """
    items_tracked = math.ceil(40 / support)
    if items_tracked > MAX_ITEMS_TRACKED:
        raise ValueError(
            f"Spark's sketch can't find shares below {MIN_SUPPORT}; count exactly"
        )
    return F.call_function(
        "approx_top_k", value, F.lit(items_tracked // 20), F.lit(items_tracked)
    )

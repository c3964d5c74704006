"""Ingest topics, landing folders and incremental table data into analytics tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value so that this package doesn't need to be installed
# on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Turn bedside monitor messages into per-encounter signal datasets with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors only need NumPy and
# PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

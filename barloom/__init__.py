"""Spark jobs that turn daily price bars into features, models, evaluations and trading reports."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and PyArrow, but not this package, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

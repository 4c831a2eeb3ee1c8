"""Spark jobs that build product recommendations from accounts, invoices and invoice lines."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need NumPy and Arrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

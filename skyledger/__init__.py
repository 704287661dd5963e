"""Spark jobs that validate, clean, summarise and publish daily weather readings per city."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Publish, maintain and analyse a public archive of air-quality readings with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so that helpers used in tasks are serialized with them. Executors
# then need PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

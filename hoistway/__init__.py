"""Hoistway: Spark jobs for the licence, inspection and incident records of elevating devices."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

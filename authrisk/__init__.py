"""Login and session risk analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from authrisk.settings import Bucket, Settings, Thresholds

# Pickle the few NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Bucket", "Settings", "Thresholds"]

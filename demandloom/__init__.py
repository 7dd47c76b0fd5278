"""Sales analytics and demand forecasting on Spark, across all time series in parallel."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy helpers with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

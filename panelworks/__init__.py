"""Spark jobs that turn published indicator feeds into forecasting-ready panel tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used in tasks work without installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

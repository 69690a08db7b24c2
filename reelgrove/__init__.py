"""Movie recommendation, web page classification and word counting on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy helpers by value with the tasks that use them, so the package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

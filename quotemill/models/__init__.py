"""Statistical models fitted to stock returns.

This is the only package that runs Python on executors. It computes matrix products and recurrences
in NumPy, on Arrow batches whose size is bounded upstream in Spark.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

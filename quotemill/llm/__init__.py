"""Operators that turn a text corpus into training data for language models.

This package is optional: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

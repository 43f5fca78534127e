"""Operators that prepare a text corpus for training language models.

Each module implements one operator as DataFrame transformations; `queries` applies them to
the tables in a data folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels by value with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Congestion analytics for smart-meter networks, built on Spark.

``plans`` contains the batch jobs, ``streaming`` their streaming counterparts, ``operators`` and ``models``
the DataFrame building blocks, ``sources`` the readers and writers, and ``functions`` the column expressions.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

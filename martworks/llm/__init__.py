"""Operators that prepare text and embedding corpora for training language models.

Functions of this package travel with the tasks that run them, so executors
need Python's Spark, Arrow and NumPy packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

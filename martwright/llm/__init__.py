"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with each job, so
executors only need NumPy, pandas and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

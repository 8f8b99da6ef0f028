"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame transformation; :mod:`coverbook.llm.jobs` applies them to the tables
in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

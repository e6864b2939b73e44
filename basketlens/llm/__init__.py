"""Operators that prepare text, page and embedding tables for model training.

Each module holds one operator that works on DataFrames; ``queries`` applies
them with production parameters to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

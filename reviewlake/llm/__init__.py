"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with its own interface over DataFrames, and a
query ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's functions by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language model training.

Every operator takes and returns DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Other columns
pass through unchanged unless an operator adds a column of the same name, which overwrites the input column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy, PyArrow and xxhash installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

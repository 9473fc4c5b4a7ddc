"""Operators that prepare a text corpus for language model training: filtering, deduplication and packing.

Each operator takes DataFrames and returns a DataFrame. Documents have an integer `doc_id` and a `text` column. Unless
documented otherwise, all input rows and columns are preserved, and output columns overwrite input columns of the same
name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

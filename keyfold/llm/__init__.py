"""Operators that turn a corpus into training data for language models: filtering, deduplication, mixing and packing.

Nothing else in the library imports this subpackage. ``jobs`` applies each operator to a directory of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

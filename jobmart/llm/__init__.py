"""Operators that prepare text for training language models: filter, deduplicate, score and pack.

Documents are rows with `doc_id` and `text` columns. Operators select only the columns they need, so
extra input columns never cause name collisions. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

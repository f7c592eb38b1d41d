"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, operators read only
the `doc_id` and `text` columns, treat null text as empty, treat each row as a separate document
even if its ID is null or duplicated, and return no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

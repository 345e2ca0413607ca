"""Operators that prepare a text corpus for training: scoring, filtering, deduplication, search and mixing.

A documents table has ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where an operator requires them.
IDs may be null or duplicated. Additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value with each task, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

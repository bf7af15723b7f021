"""Prepare a text corpus for LLM training: filtering, deduplication, scoring and packing.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Nothing else in ``rollbook`` depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

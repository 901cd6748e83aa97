"""Preparation of text for training language models: filtering, de-duplication, formatting, tokenizing, search.

Every module holds one operator that takes and returns DataFrames; ``jobs``
holds the jobs that apply them to a folder of tables.  Functions that run in
Spark's Python workers are sent to them by value, so that executors need no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text and embeddings for language model training.

The operators filter, deduplicate, score, search, tokenize and pack a corpus. They select only the
columns they need, so extra input columns never cause name collisions. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

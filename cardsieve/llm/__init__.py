"""Operators that turn a raw text corpus into language-model training data.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, null text is treated as empty, other columns are ignored regardless of their names, and
an empty corpus produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. For this to work, task
# functions must not reference objects whose other methods call into the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

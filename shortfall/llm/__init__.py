"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and treats null text as
empty. ``queries`` applies them to the ``documents`` table with their production settings.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

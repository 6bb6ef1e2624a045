"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator selects its required columns
before adding new ones, so extra input columns cannot cause name collisions. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

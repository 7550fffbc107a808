"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and selects the columns it needs first, so
extra columns may have any name. Null text is treated as empty, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

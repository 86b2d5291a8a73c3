"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and selects only the
columns it needs, to avoid name collisions. Null text is treated as empty, long texts are never truncated, and
empty input produces empty output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

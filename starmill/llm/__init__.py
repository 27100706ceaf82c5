"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package. ``jobs`` applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for language model training: scoring, filtering, deduplication and tokenization.

``jobs`` applies each operator to a directory of raw tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

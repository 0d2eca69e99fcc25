"""Operators that turn raw text and web pages into training data for language models.

Task code is pickled by value, so executors need its dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for training language models.

Functions that run inside tasks travel to the executors by value, so that
these need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text for training: language, quality, duplicates, mixing, packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so they need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preparation for language model training: scanning, filtering, deduplication, search, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

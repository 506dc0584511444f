"""Training-data preparation: deduplication, filtering, encoding, formatting and packing of text."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so a cluster needs no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need dependencies like numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

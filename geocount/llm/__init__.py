"""Operators that prepare large text corpora and vectors for model training."""

import sys

from pyspark import cloudpickle

# Python functions of this package run on executors; shipping them by value
# means executors need numpy and Arrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

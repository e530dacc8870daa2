"""Operators that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Executors receive these modules by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for training language models. The rest of the library doesn't use them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preparation for language model training: archiving, filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

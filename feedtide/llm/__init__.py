"""Text preprocessing for language model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

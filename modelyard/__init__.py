"""Modelyard: train and evaluate predictive models from raw tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors need NumPy and Arrow but not modelyard itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

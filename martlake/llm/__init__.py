"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames, and the job that
applies it to the ``documents`` table of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for training language models.

Spark ships the functions of this package to its executors by value, so they
need numpy and pyarrow (and tokenizers, where an operator says so), but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

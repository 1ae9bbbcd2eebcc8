"""Operators that prepare text corpora for training language models.

Functions of this package run inside Spark's Python workers.  They are pickled
by value, so a cluster needs no installed copy of the package on its executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

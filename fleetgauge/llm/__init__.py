"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a source folder.  Functions that run inside
Spark tasks are shipped by value, so executors need no installed package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

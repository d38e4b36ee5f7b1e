"""Operators for preparing text corpora as training data, each a Spark job over a documents table.

The Python code that runs inside tasks is shipped by value, so executors need numpy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

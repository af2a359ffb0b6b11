"""Operators that turn raw documents, pages and conversations into training data for language models.

Nothing else in the library imports this package. Its task functions are pickled by value, so the library does not
need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

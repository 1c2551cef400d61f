"""Operators that prepare a text corpus for training language models.

The functions that run inside tasks travel with them, so executors need not have this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

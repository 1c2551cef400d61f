"""NumPy routines that run inside Spark tasks.

They are pickled by value with the calling tasks, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Python helpers that run inside Spark tasks, each on a bounded amount of data.

They are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

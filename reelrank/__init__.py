"""Movie-rating analytics and hybrid recommendations on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so this package does not need to be installed on
# the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

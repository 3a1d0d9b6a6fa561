"""Linear algebra kernels that run on Arrow batches in Spark tasks, for steps SQL functions cannot express."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""NumPy kernels that the corpus operators run on size-bounded blocks inside Spark tasks."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

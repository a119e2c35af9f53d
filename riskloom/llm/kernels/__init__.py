"""NumPy kernels that process one bounded batch. Spark handles partitioning, shuffles and merging."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

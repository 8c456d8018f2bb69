"""NumPy arithmetic that tasks run on one bounded block of rows at a time."""

import sys

from pyspark import cloudpickle

# The kernels travel with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Keep search indexes, triple stores and file stores in sync with linked-data repositories."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

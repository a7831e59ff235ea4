"""Text corpus preparation for language-model training: filter, deduplicate, tokenize, pack, write.

Spark partitions and shuffles the data, and NumPy and Arrow kernels process one bounded slice at a
time. The kernels are pickled by value, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

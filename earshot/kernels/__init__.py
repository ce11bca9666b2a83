"""NumPy kernels that process one bounded-size block at a time.

Spark partitions, shuffles and combines the blocks. These modules are pickled by value with the
tasks that use them, so executors need NumPy and PyArrow but don't need this package installed.
Kernels must therefore not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

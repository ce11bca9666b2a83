"""Kernels that process one bounded batch of texts in a task. Spark splits, routes and merges them.

These modules are pickled by value with the tasks that use them, so executors don't need this
package installed. They must therefore import nothing from it except other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

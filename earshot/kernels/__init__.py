"""NumPy kernels that run inside Spark tasks on bounded chunks of data.

Kernels are pickled by value and shipped with the tasks, so executors need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

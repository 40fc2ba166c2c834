"""NumPy kernels that a Spark task applies to one bounded-size block of rows.

Spark partitions the rows into blocks; the kernels only do the arithmetic. They are pickled by
value, so executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

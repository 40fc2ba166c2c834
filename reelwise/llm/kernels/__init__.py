"""NumPy routines that a task applies to one bounded chunk of texts, fingerprints or suffixes.

They are pickled by value, so executors need NumPy, PyArrow and xxhash but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

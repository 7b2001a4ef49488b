"""The few NumPy routines that run inside tasks, on one bounded batch, tile or file at a time.

They travel with the tasks, so executors need not have this package installed. For that reason they
may import only one another, the standard library, NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

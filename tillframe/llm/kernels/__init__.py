"""NumPy and Arrow routines that run inside tasks, on a few megabytes of text at a time.

They travel with the tasks, so executors need not have this package installed. For that reason they
import nothing from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

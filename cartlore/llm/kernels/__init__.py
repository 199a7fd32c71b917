"""NumPy kernels for the corpus operators, each processing one bounded-size chunk from Spark.

Like ``cartlore.kernels``, they are pickled by value and shipped with the task, so they must not
import non-kernel parts of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

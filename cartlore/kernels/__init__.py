"""NumPy kernels that run inside Spark tasks, each on a bounded chunk of data.

Kernels are pickled by value and shipped with the task, so executors need NumPy, pandas and Arrow
but not this package. Modules here must therefore not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

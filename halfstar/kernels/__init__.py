"""Array kernels that run inside Spark tasks on blocks of bounded size.

These modules depend only on numpy and Arrow. They are pickled by value with the tasks that use
them, so the package does not have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

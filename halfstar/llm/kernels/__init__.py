"""The array code that the corpus operators run inside tasks, on slices of bounded size.

These modules travel with the tasks that use them, so the package does not have to be installed on
the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

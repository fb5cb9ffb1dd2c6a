"""The anomaly model: a standard scaler and an isolation forest (Liu, Ting and Zhou, ICDM 2008)."""

import sys

from pyspark import cloudpickle

# Only this package runs inside tasks. Pickle it by value so that the library does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

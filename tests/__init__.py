import sys

from pyspark import cloudpickle

# Fakes that are defined in tests are used inside tasks too.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for LLM training. The rest of rinkcast does not depend on it."""

import sys

from pyspark import cloudpickle

from rinkcast import errors

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)

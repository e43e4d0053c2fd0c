"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and search.

Nothing else in the library imports this package. Code that runs inside tasks is pickled by value, so executors
need the third-party dependencies but do not need flightlens installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

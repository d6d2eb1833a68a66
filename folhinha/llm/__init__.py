"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from folhinha import plans

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(plans)

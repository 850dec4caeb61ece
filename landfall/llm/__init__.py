"""Text corpus preparation for training language models.

The operators take and return DataFrames; ``queries`` applies each of them to a folder of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

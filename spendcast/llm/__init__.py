"""Text corpus preprocessing for language model training.

Operators scan their input multiple times and require the same rows on each scan, so pass them
materialized tables. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value with each task that uses it, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

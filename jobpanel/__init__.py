"""Labour-market analytics over repeatedly observed online job adverts, on PySpark.

``functions`` build columns, ``operators`` turn DataFrames into DataFrames, ``sources`` read and write
files, ``plans`` and ``streaming`` are the jobs that put those together, and ``queries`` offers each result
as a function of a session and a data folder.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few helpers that run inside tasks travel with those tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

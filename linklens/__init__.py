"""linklens: explain and profile record-linkage results with Spark.

Task-side code (pandas UDFs, ``mapInPandas`` functions) is shipped to the
executors by value, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""lakeload: load line-delimited record feeds and CSV exports into partitioned tables with Spark.

Every step is a DataFrame operation: records are parsed, validated, typed, reshaped and
written on the executors; the driver only ever sees stream names, declared schemas, row
counts and bookmarks.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers run inside Arrow-batched UDFs on the executors. Pickling this package by
# value ships those helpers with the job, so executors need no separate installation.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"

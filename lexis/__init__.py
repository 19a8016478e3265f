"""lexis: text classification and clustering on Spark tables and streams.

Every operator takes and returns Spark DataFrames; the row-level work runs on
the executors through the DataFrame API, Spark ML and Structured Streaming.
Only bounded results (metrics, class lists, small model summaries) ever reach
the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs and applyInPandas bodies defined here are shipped to the
# executors by value, so workers run them without the package installed
# (no --py-files needed for a plain spark-submit of a job that imports it).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

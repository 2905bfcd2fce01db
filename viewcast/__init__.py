"""viewcast: profiling, diagnostics and forecasting of daily page-view series on Spark.

Every operator takes and returns Spark DataFrames. Per-series numerical kernels
run inside Spark tasks; the package is shipped to Python workers by value, so
executors need no installation of it.
"""

from pyspark import cloudpickle as _cloudpickle

import viewcast as _self

_cloudpickle.register_pickle_by_value(_self)

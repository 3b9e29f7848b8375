"""Anomaly detection over order time series, on Apache Spark.

Orders are grouped into *cells* (one value combination of a pair of categorical dimensions) and
*series* (one combination of all monitored dimensions). The daily features of a series are the
shares of the cells it belongs to. Trend and weekly seasonality are removed, and an LSTM
autoencoder scores each series and day by the reconstruction error of the residuals.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Cosine k-means clustering of text documents, written as Spark DataFrame jobs.

The package turns question-and-answer site dumps (or any table of text) into
hashed TF-IDF vectors and groups them with Lloyd's algorithm under cosine
distance, either as one clustering or as a sweep of many clusterings that
share every pass over the data.

Functions executed inside Python tasks are defined in this package; it is
registered with cloudpickle so that tasks receive them by value and executors
do not need the package installed.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

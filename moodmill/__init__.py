"""Sentiment analytics for labelled comments on Spark, from ingestion to scoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

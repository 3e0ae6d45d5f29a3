"""Spark jobs for stock index earnings, forecasts and valuation.

``sources`` reads and writes inboxes, manifests and the versioned store; ``functions`` provides column
expressions; ``operators`` and ``models`` provide DataFrame transformations; ``plans`` and ``streaming`` contain
the jobs that update a store; ``queries`` runs any of these on a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so that executors don't need the package installed.
# They must call each other directly by name, because a module-qualified call would serialize the whole module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

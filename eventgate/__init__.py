"""eventgate: validated event ingestion and its analytics as Spark DataFrame jobs.

Schema-tagged binary events are split from their frame, decoded against a
versioned contract, checked by ordered business rules, routed to an event
table (insert-if-absent, so retries add nothing) or to a dead-letter sink
that keeps the original bytes for replay, and reported on.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value inside each task,
# so a cluster needs no separate install of the package for its UDFs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

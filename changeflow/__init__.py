"""changeflow: change-data-capture processing on Spark.

Decodes self-describing and nested JSON change messages into typed tables,
enriches them with SQL, lookups and stream joins, applies inserts, updates
and deletes idempotently by version, archives and replays change logs,
routes messages, reconciles sources against targets and reports pipeline
latency, with the same DataFrame functions for batch jobs and Structured
Streaming.
"""

import sys

from pyspark import cloudpickle

# Python helpers that run inside tasks (vectorised UDFs) are shipped by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""dropwise: notification-driven file ingestion on Apache Spark.

Storage systems announce each new object with a "file arrived" message. dropwise turns a
stream (or a stored log) of such messages into loaded tables: it extracts the object path
from each message, routes the path to every configured source whose matcher it contains,
resolves the path to stored objects, reads their lines, splits or parses them against the
source's declared schemas, converts values to the output types, sets aside what cannot be
loaded with a reason, and appends the rest to per-source tables in a replay-safe way.

Every step is a DataFrame -> DataFrame function shared by batch replay and Structured
Streaming, so Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python that runs inside Spark tasks (Arrow-batched UDFs, file readers) is shipped by
# value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

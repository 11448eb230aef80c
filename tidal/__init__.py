"""tidal: event-stream analytics as Spark DataFrame operators.

Operators take and return DataFrames, so they compose with ``df.transform``
and run on a cluster unchanged.  Ordered, per-key logic (running totals,
sessions, pattern matching) is expressed with window functions over
key-and-range segments, so that no single hot key lands in one task.
"""

import sys

from pyspark import cloudpickle

# Python functions from this package that run on executors (pandas steps) are
# shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

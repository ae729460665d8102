"""eddy: batch and stream analytics on Spark SQL and Structured Streaming.

The package turns a shop's behaviour log, broker messages, text files, staff
files, sensor readings, rack telemetry and payment logs into reports, stream
ingests and event-pattern alerts.  Every job is a plain function from
DataFrames (or a table folder) to a DataFrame, so Catalyst plans the work.

Layout:

* ``eddy.sources``   -- declared table schemas, file, JDBC and topic readers.
* ``eddy.functions`` -- column expressions: tokenizers, strict JSON numbers,
  time labels.
* ``eddy.operators`` -- reusable operators: skew-safe ordered prefixes,
  windows, joins, late-data handling, event patterns, user functions.
* ``eddy.streaming`` -- restartable Structured Streaming jobs and sinks.
* ``eddy.plans``     -- the concrete jobs over the tables, one function per
  report, each taking ``(spark, table_dir)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers receive this package's functions and classes by value, so
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

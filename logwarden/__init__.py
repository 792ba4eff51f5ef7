"""Anomaly detection over API request logs, on Spark.

Jobs read JSON request logs from a queue topic (or its landed copy), decode
them into typed columns, score them through a model service or a
reconstruction model fitted on the cluster, and publish flagged requests as
JSON alerts.  Every job is a DataFrame or Structured Streaming plan.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (Arrow/pandas functions, transports)
# is shipped with the task by value, so executors need not have this
# package installed.  Deployments may still ship it with --py-files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

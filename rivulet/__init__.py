"""rivulet: stream-and-table analytics as Spark DataFrame jobs.

Logs of keyed records (facts and changelogs with deletes) are processed with
plain functions from DataFrames to DataFrames. Each job has a batch form that
replays a whole log and, where it matters, a Structured Streaming form that
gives the same answer incrementally and survives restarts.

Subpackages:

* ``sources``   - typed log readers, JSON purchase decoding, sinks.
* ``functions`` - column expressions (tokenizer, card mask, salary titles ...).
* ``operators`` - reusable operators: prefix scans, changelog tables, joins,
  windows, keyed state.
* ``plans``     - the business jobs (text, retail, sales, payroll, game,
  web traffic, ward monitoring, users), one function per job.
* ``streaming`` - continuous forms of the jobs, with checkpoints.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (user folds, pandas UDFs, the tokenizer
# UDTF, stateful processors) is pickled by value, so executors need not have
# this package installed; shipping it by reference would fail on any worker
# whose path lacks it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

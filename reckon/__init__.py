"""Reconcile employee rosters against insurer registries with Spark.

The package is organised by role:

* ``sources``   – reading the input tables, decoding registry XML documents,
  classifying intake files and decoding roster workbooks.
* ``functions`` – column expressions: comparison keys, name forms, run labels.
* ``operators`` – DataFrame-to-DataFrame steps: roster eligibility and
  dedup, batch acceptance, the reconciliation itself, the report layout,
  history and analytics operators.
* ``sinks``     – staging tables, report files, run snapshots, restartable runs.
* ``plans``     – end-to-end jobs, one function ``(spark, data_dir)`` per job.
* ``streaming`` – the same jobs driven by Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

# Ship the package's Python helpers (the accent fold, the XML decoder) with
# each task by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

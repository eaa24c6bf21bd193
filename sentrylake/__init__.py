"""sentrylake: cloud security-event analytics as Spark DataFrame jobs.

Landed threat findings and audit logs are normalised into one event store;
events are scored with a distributed isolation forest and a weighted risk
formula, triaged into incidents, turned into ticket and remediation tables,
loaded into a principal/event/resource graph, and configuration documents are
checked against deny rules.  Every job is a DataFrame -> DataFrame function;
I/O happens only at the edges (``sources`` and the writers in ``plans``).
"""

__all__ = ["session"]

import sys as _sys

try:
    # Ship this package's functions by value inside pandas UDFs, so executors
    # need no installed copy of it.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass

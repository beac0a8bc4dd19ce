"""forgelake: Spark-native analytics over software-forge activity logs.

The library loads hourly JSON-line event archives, polled feed pages and
webhook deliveries into deduplicated tables, flattens pushes into commit rows,
keeps per-repository daily commit counts current (batch or Structured
Streaming), and rebuilds activity feeds, repository statistics and current
entity state from the event log.  Every operator is a plain
``DataFrame -> DataFrame`` function; I/O lives at the edges in
:mod:`forgelake.sources` and :mod:`forgelake.streaming`, and the named jobs
that tie them together live in :mod:`forgelake.plans`.
"""

__version__ = "0.1.0"

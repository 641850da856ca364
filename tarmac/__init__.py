"""Flight-cancellation analytics and model monitoring on Spark.

Subpackages:

- ``tarmac.sources``: readers for the raw feeds and monitoring tables, catalog tables, sinks.
- ``tarmac.functions``: column expressions (conversions, calendar and route keys, rates).
- ``tarmac.operators``: DataFrame-in, DataFrame-out building blocks.
- ``tarmac.plans``: whole jobs that take a folder of input tables and return a result.
- ``tarmac.streaming``: Structured Streaming versions of the ingest, scoring and monitoring jobs.
"""

__version__ = "0.1.0"

"""telemark: PySpark analytics for device telemetry, skewed sales and activity streams.

Every job is a function from DataFrames (or a table folder) to a DataFrame, built
from the DataFrame, SQL and Structured Streaming APIs so that Catalyst plans it and
the work spreads over the cluster. The subpackages are:

- ``sources``: declared table schemas, strict JSON ingestion, storage folders.
- ``functions``: column-level helpers (event time, array transforms, user functions).
- ``operators``: multi-step DataFrame operators (skew handling, ordered scans,
  ledgers, sketches, a classifier).
- ``streaming``: streaming sources, sinks and stateful operators.
- ``plans``: the named queries, each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

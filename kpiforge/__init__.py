"""kpiforge: periodic KPI reporting on Spark.

Cleans messy monthly and quarterly returns, loads them into validated tables,
joins each month to its quarter's snapshot (or the latest one), checks the
result and computes dashboard measures, all as DataFrame functions that
Catalyst plans and Spark runs across a cluster.

Subpackages:

- ``functions``: Column expressions (parsing, coercion, rates, bands).
- ``sources``: readers, writers and catalog tables.
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: the hospital KPI preset and its report jobs.
- ``streaming``: incremental ingest, upserts and live aggregates.
"""

__version__ = "0.1.0"

"""Loan-portfolio reporting and survey statistics on Apache Spark.

The package is organised by role:

* ``sources``   - declared table schemas, readers and table/partition sinks.
* ``functions`` - Column-level building blocks: business calendar, banding, text.
* ``operators`` - DataFrame-level building blocks: ledgers, loan servicing, ranking.
* ``plans``     - report jobs that combine operators into full results.
* ``streaming`` - Structured Streaming ingestion and running totals.
* ``stats``     - grouped statistics reduced to moments on Spark.
"""

__all__ = ["session"]

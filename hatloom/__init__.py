"""Manufacturing and accounting analytics for a headwear factory, built on Spark.

Every job is a function from DataFrames to a DataFrame that runs over whole tables:
cost-of-goods allocation, bill-of-materials explosion and variance, stock ledgers and
point-in-time availability, attendance from clock devices, document numbering,
receivables and ledger audits.

Layout:

- ``sources``: typed table readers, landed-data ingest and table writers (sinks).
- ``functions``: shared column expressions and DataFrame building blocks
  (half-up rounding, graph walks, as-of lookups, scratch locations).
- ``operators``: the domain operators, one module per business area.
- ``plans``: ready-made jobs that read a folder of tables and run an operator with
  its usual parameters; each takes ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the attendance and stock jobs.
"""

__version__ = "0.1.0"

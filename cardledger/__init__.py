"""Card-payment analytics on Spark: batch reports and a micro-batch speed layer.

The package turns delivered payment files (or broker messages) into one typed
ledger and derives every report from it with DataFrame operations:

* ``functions``  -- Column expressions: quote-aware field splitting, number,
  coordinate and date parsing, leisure categories, point-in-polygon tests.
* ``sources``    -- readers for delivered files, tables and the payment topic.
* ``operators``  -- ledger ingest, entity tables, reports and customer metrics.
* ``sinks``      -- CSV / JSON / Parquet / text writers and topic publishing.
* ``streaming``  -- per-micro-batch metrics and stateful running metrics.
* ``plans``      -- the end-to-end batch and speed layers and the serving view.
* ``jobs``       -- one ``(spark, tables_dir) -> DataFrame`` function per report.
"""

__version__ = "0.1.0"

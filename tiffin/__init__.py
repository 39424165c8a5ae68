"""tiffin: batch analytics for food-delivery exports on Apache Spark.

The library turns five raw exports (restaurants, foods, menus, users and
order lines) into cleaned, joined and summarised tables, audits them and
publishes them to Parquet and JDBC targets.  Everything is expressed with
the DataFrame API so that Catalyst plans it and the work scales with the
cluster:

* ``tiffin.functions``  -- Column -> Column cleaning rules
* ``tiffin.operators``  -- generic DataFrame operators (dedup, lookups,
  audits, sketches, graph and learning helpers)
* ``tiffin.sources`` / ``tiffin.sinks`` -- CSV, zip archive, Parquet and
  JDBC input and output
* ``tiffin.plans``      -- the domain tables built from those operators
* ``tiffin.streaming``  -- Structured Streaming versions of order cleaning
* ``tiffin.jobs``       -- ready-to-run jobs of ``(spark, input_root)``
"""

__version__ = "0.1.0"

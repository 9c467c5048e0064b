"""stratum: Bronze/Silver/Gold batch analytics on plain Apache Spark.

Raw tabular extracts are bound to a fixed schema (Bronze), validated and
enriched by declarative rules (Silver) and summarised into report tables
(Gold).  Every step is a lazy ``DataFrame -> DataFrame`` transform built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
scan and keeps the work inside whole-stage code generation.  Only sinks run
jobs.

Packages:

* ``functions`` - Column builders (text normalization, CSV field binding,
  ordinal scores, buckets, guarded ratios, Pearson correlation).
* ``operators`` - DataFrame operators (quality rules, cleaning, feature
  derivation, marts, profiling, models).
* ``sources`` - landed CSV lines, catalog tables and layers, JDBC.
* ``plans`` - layer compositions and the end-to-end refresh.
* ``streaming`` - Structured Streaming versions of the ingest and marts.
* ``presets`` - the student-performance rule set.
* ``jobs`` - ready-to-run jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

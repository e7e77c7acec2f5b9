"""Service-desk analytics on Spark.

Reports, dashboards, listings, access and data-quality checks, and batch or
streaming application of change logs over the desk tables (users, projects,
tickets, comments, installed products, notifications, uploads).

Layout:

* ``sources``   fixed table schemas, loading, snapshots and JSON export
* ``functions`` shared column expressions and skew-safe ranking helpers
* ``operators`` DataFrame-to-DataFrame operators, one module per area
* ``plans``     jobs of ``(spark, root)`` that load tables and run operators
* ``streaming`` Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"

"""brickyard: order, inventory and customer analytics for a building-materials shop, on Spark.

The package is a set of DataFrame functions:

* ``sources``   - typed table readers, request and callback decoders, JSON export,
  schema upgrade, JDBC copy and the multi-table publish convention.
* ``functions`` - Column expressions (key cleaning, phone dialing form, rupee text, labels,
  packed item text).
* ``operators`` - table-level jobs (stock allocation, catalog, order events, customers,
  staff, data quality, revenue).
* ``plans``     - end-to-end jobs that read a folder of tables and return one DataFrame.
* ``streaming`` - Structured Streaming versions of intake, order state, daily revenue and
  catalog maintenance.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

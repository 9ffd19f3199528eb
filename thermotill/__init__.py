"""thermotill: relate point-of-sale receipts to local weather with Spark.

The package is a set of composable ``DataFrame -> DataFrame`` operators built
from Spark's own expressions, plus batch and stream jobs that
chain them.  Sub-packages:

- ``functions``: column expressions (coordinate snapping, geohash, order size,
  great-circle distance) and the session SQL functions built from them.
- ``sources``: table, CSV and stream readers, sinks and scratch folders.
- ``operators``: table-level transformations and analytical reports.
- ``live``: stream jobs over receipt, weather and profile
  feeds.
- ``plans``: end-to-end jobs and one entry point per report, each taking a
  session and a folder of tables.
"""

__version__ = "0.1.0"

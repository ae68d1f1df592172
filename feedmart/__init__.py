"""feedmart: turn landed JSON feed responses into query-ready tables with Spark.

The package decodes landed API responses (positions, a daily media item, a
paged people roster and a "who is up now" list), loads them as append-only
logs or replaceable snapshots, and builds the marts and reports on top:
distance and speed along position tracks, a roster enriched by name matching,
latest-record lookups, paging, quality reports and streaming variants.

Every public function takes and returns DataFrames (or writes through the
sinks in :mod:`feedmart.sinks`), so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"

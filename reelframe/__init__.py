"""reelframe: ratings and movie-catalog analytics as lazy Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - declared schemas, readers for the raw tables and the lake
  (where bronze, silver and gold tables are written).
* ``functions`` - reusable column expressions (validity checks, UTC calendar
  arithmetic, title and genre parsing, tag normalisation).
* ``operators`` - generic DataFrame operators (latest row per key, z-scores,
  min-max blends, histograms, top-k selection, sessionisation).
* ``plans``     - the ratings-domain jobs composed from the operators.
* ``streaming`` - Structured Streaming versions of the ingest and rollups.
"""

__version__ = "0.1.0"

"""reelstats: rating analytics and recommendations on Spark.

Every public function takes and returns DataFrames (or writes a table)
so that Catalyst sees one plan per query. The sub-packages are:

* ``functions``  column expressions: validity rules, title and genre parsing,
  time conversion, rounding, id parsing, distributed row numbering;
* ``sources``    readers and writers: raw Parquet tables with declared schemas,
  CSV, JDBC databases, document stores, chunked and JSON exports;
* ``operators``  cleaning, lookups, joins, statistics, rankings, the linear
  baseline and the ALS recommender;
* ``plans``      whole jobs over a data folder, one per named query;
* ``streaming``  Structured Streaming jobs over the rating feed.
"""

__version__ = "0.1.0"

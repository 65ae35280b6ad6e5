"""starforge: dimensional ETL and activity analytics on Spark DataFrames.

The package stages raw music-streaming and football data, builds star schemas
and keyed lookup tables, loads them under overwrite, append, upsert and
insert-if-absent rules, and checks the results. Everything is expressed with
the DataFrame API so Catalyst plans the work and only small reports ever reach
the Spark driver.

Layout:

* ``sources``    readers for JSON trees, CSV folders and Parquet tables
* ``functions``  column expressions: epoch conversion, calendar parts, keys, names
* ``operators``  projections, joins, loads, sinks and data-quality checks
* ``models``     table builders for the music, session and football models
* ``plans``      whole jobs and ready-to-run queries over a folder of tables
* ``streaming``  Structured Streaming loads with checkpointed progress
"""

__version__ = "0.1.0"

"""tripyard: a Spark warehouse for taxi and for-hire trip feeds.

The package loads monthly landing files of three trip feeds (yellow and green
metered trips, for-hire vehicle trips), the dispatch-base listing and the
rate-code file; cleans, deduplicates and enriches the trips; publishes fact,
dimension and consolidated tables; and answers profiling and trip-time
questions with DataFrames and SQL.

Layout:

* ``feeds``       descriptions of the three trip feeds (names, schemas, rules)
* ``functions``   column expressions (durations, calendar parts, file names)
* ``sources``     readers for landing files, raw landing tables and catalog tables
* ``operators``   DataFrame -> DataFrame steps (cleaning, joins, profiling)
* ``warehouse``   sinks and catalog helpers
* ``plans``       end-to-end jobs and reports built from the pieces above
* ``streaming``   Structured Streaming ingest and live reports
"""

__all__ = ["feeds"]

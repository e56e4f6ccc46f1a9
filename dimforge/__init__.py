"""dimforge: dimensional models of entities and their activity over time, on Spark.

The library turns raw event and periodic tables into deduplicated fact tables,
cumulative date lists, 32-bit activity bitmaps, monthly metric arrays,
cumulative dimensions with nested history, and type-2 slowly changing
dimensions.  Every model comes as a one-pass backfill and as an incremental
step, written as DataFrame transformations over built-in Spark functions.

Layout:

* ``sources``   -- declared table schemas, batch and stream readers, writers.
* ``functions`` -- column expressions (time parsing, text flags, bits, tiers).
* ``operators`` -- generic DataFrame -> DataFrame operators.
* ``plans``     -- the jobs over the basketball and site-activity tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

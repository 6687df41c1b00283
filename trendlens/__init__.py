"""Trend analytics for social-media posts on Apache Spark.

The package turns landed feed lines and topic records into typed posts,
counts hashtags, keywords, authors and watched words per five-minute batch,
keeps per-batch summary tables, and answers trailing-window questions such as
"which hashtags trended in the last hour?".  Every job is a DataFrame plan:
batch jobs and Structured Streaming jobs share the same operators, which use
Spark's built-in functions so that Catalyst can push filters and prune
columns down to the scans.

Layout:

* ``sources``   -- reading landed tables, decoding JSON records, catalog and CSV sinks
* ``functions`` -- column expressions: time grids, tokenizing, keyword rules
* ``operators`` -- DataFrame -> DataFrame building blocks (summaries, reports, graphs, sketches)
* ``plans``     -- runnable jobs of the form ``job(spark, tables_dir, ...)``
* ``streaming`` -- the continuous relay and summarizer jobs
"""

__version__ = "0.1.0"

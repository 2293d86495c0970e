"""tallyframe: batch frequency and summary analytics on Spark DataFrames.

The library turns raw text lines and delimited records into word counts,
per-category case counts, money totals and price groupings.  Every operator
is a plain function over DataFrames and Columns built from Spark's own
expressions, so Catalyst plans the work and it runs on any cluster size.

Packages:

* ``tallyframe.functions``  column expressions (tokens, fields, money, dates, percent text)
* ``tallyframe.sources``    readers and writers (text folders, records, key/value text, reports)
* ``tallyframe.operators``  reusable aggregations (counts, buckets, shares, sketches, merges)
* ``tallyframe.plans``      the analytics jobs, over DataFrames and over a folder of tables
* ``tallyframe.streaming``  the same jobs as restartable Structured Streaming queries

The command line (``python -m tallyframe``) runs the file-to-file jobs and the
streams; see ``tallyframe.__main__``.
"""

__version__ = "0.1.0"

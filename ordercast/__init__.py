"""ordercast: demand forecasting over order-line tables, written as Spark jobs.

The package turns raw purchase-order lines and point-of-sale scans into clean,
gap-free demand series, derives calendar, lag and rolling features, audits
whether data is fit for forecasting, and trains, backtests and blends
forecasters for every series in parallel.  Every operator is a function from
DataFrame to DataFrame; column roles (series keys, time, target) are
arguments, so the same operator serves products, brands or scan items.

Layout:

* ``functions`` - column expressions (text scrubbing, parsing, calendars,
  error metrics).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources``   - readers and writers: raw zone, feature table, registry,
  metrics log, workbooks, reports.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming and file-by-file incremental jobs.
"""

__version__ = "0.1.0"

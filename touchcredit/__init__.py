"""touchcredit: multi-touch marketing attribution as Spark DataFrame jobs.

Sessions, their media cost and orders (conversions) come in as raw, dirty
records.  The library keeps the current record per key, pairs every order with
the earlier sessions of the same visitor (its *journey*), shares each order's
credit among those sessions (equally, or through an external scorer whose
recorded responses it can parse and replay), stores the shares per order and
rolls spend, credit and credited revenue up by channel and day.

Subpackages:

* ``functions``  column expressions (strict instants, ratios, name folding)
* ``sources``    explicit schemas, raw readers, current-row selection,
                 versioned table store and CSV export
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole runs that read, write and publish outputs
* ``streaming``  Structured Streaming jobs that maintain the same outputs
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"

"""searchlake: search and web marketing analytics for many clients at once, on Spark.

The package is organised by role:

* ``functions``  column expressions (dates, text, JSON checks, HTML cards, string similarity)
* ``sources``    readers and flatteners for control tables and landed vendor responses
* ``operators``  DataFrame -> DataFrame reports, joins, validation and publishing steps
* ``plans``      named jobs that read a folder of tables and return a result DataFrame
* ``streaming``  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"

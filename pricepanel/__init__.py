"""pricepanel: Spark jobs that turn spreadsheet-published price histories into tidy, checked tables.

Subpackages:

* ``functions``: Column expressions (amount parsing, exact decimal arithmetic).
* ``sources``: table scans, the workbook scan and the table sinks.
* ``operators``: DataFrame -> DataFrame building blocks.
* ``plans``: the queries, each a function of ``(spark, root)``.
* ``streaming``: Structured Streaming jobs over landed editions.
"""

__version__ = "0.1.0"

"""Retail sell-out and inventory jobs for Apache Spark.

``plans`` contains the batch jobs and ``streaming`` their streaming counterparts. Both are built
from ``operators`` and ``models`` (DataFrame transformations), ``functions`` (column
expressions) and ``sources`` (readers and writers).
"""

__version__ = "0.1.0"

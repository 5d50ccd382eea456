"""A sales warehouse with county-level forecasting, built on Apache Spark.

The package provides column expressions (``functions``), DataFrame transformations (``operators``), I/O
(``sources``) and forecasters (``models``). ``plans`` and ``streaming`` combine them into jobs.
"""

__version__ = "0.2.0"

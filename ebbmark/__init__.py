"""A revision-aware warehouse for economic time series, built on PySpark.

``sources`` reads landed API responses and catalogs, ``operators`` and ``models`` transform
DataFrames, ``warehouse`` stores them, ``jobs`` and ``streaming`` keep the warehouse up to date,
and ``plans`` provides predefined queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"

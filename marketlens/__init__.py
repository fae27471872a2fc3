"""marketlens: Spark-native analytics for a B2B distribution marketplace.

Every public query is a plain function ``query(spark, source, **params) -> DataFrame``
where ``source`` is a folder holding one Parquet file per table. Internally the
queries are compositions of ``DataFrame -> DataFrame`` operators built from
Spark's own functions, so Catalyst prunes columns, pushes filters into the scan
and picks join strategies at run time.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

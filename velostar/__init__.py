"""velostar: bike-hire analytics on Spark.

Staging, a star schema (date, station and bike dimensions around a rental fact), six
marts, the analyses built on them and the data-quality checks, all as DataFrame
functions built from Spark's own expressions.
"""

__version__ = "0.1.0"

"""loglake: log analytics on Spark.

Raw SSH, host, tagged and web-application log lines are refined into bronze,
silver and gold tables, checked for quality, scored for risk and anomalies,
and summarised, in batch or as Structured Streaming jobs.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can prune, push down and fuse the whole chain.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""panelkit: Spark-native ETL, statistics and models for entity-by-year indicator panels.

Landed indicator files, monthly series, detail exports, ranking pages and forecast
payloads are cleaned, aligned into subject tables and a feature panel, profiled,
correlated, imputed and modelled, all as Spark DataFrame / MLlib / Structured
Streaming jobs. See README.md for the list of jobs.
"""

__version__ = "0.1.0"

"""Jobs: compositions of sources, operators and models over the landed tables.

Job functions take a SparkSession and the folder holding the landed tables, write
what the job publishes under the session's output folder, and return a DataFrame.
"""

"""Jobs: each reads the tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that also write tables take an
optional ``out_dir`` (see `pluvio.sources.store`).
"""

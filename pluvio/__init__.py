"""pluvio: seasonal rainfall analytics on Spark.

Keyed DataFrame operators for gauge and regional rainfall series (regional
roll-ups, climatologies, rolling means, anomalies, correlations, k-means
regimes and changepoint trend forecasts), plus the jobs that run them over
the gauge-year archive, the monthly report feed and the national series.
"""

__version__ = "0.1.0"

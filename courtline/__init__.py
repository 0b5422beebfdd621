"""courtline: Spark jobs for point-by-point logs of two-sided contests.

The library cleans a charted tennis point log, reduces it to one row of serve,
return, rally, break-point and net statistics per match, checks data quality,
compares winners with losers, selects predictors and evaluates classifiers.
Every pass over rows runs as a Spark DataFrame job; model code on the Spark
driver only sees summaries whose size does not depend on the number of rows.
"""

__version__ = "0.1.0"

"""tickerlake: daily stock-bar analytics on Spark.

Bronze, silver and gold tables of open/high/low/close/volume bars, built and
refreshed with DataFrame operations: returns, moving averages, volatility,
sector breadth, data-quality checks and reports.
"""

__version__ = "0.1.0"

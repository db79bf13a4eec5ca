"""quantfold: market time-series analytics on Apache Spark.

Turns landed exchange responses and daily price history into typed candle,
funding, tick and position tables, and computes calendar and technical
features, weekday price-pattern statistics, walk-forward factor forecasts,
Kelly-sized signals, funding costs, trailing stops, profit and loss and
carry-trade returns for many symbols at once.  Every job is a function from
DataFrames to DataFrames; nothing places orders.
"""

__version__ = "0.1.0"

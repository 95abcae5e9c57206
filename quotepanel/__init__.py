"""quotepanel: a Spark-native screener for daily market prices.

From listings and raw candle deliveries it builds clean daily price histories,
computes returns, volatility and compounded growth, ranks instruments within
each currency, produces those rankings for every scheduled tick, audits the
loader and scheduler logs, and fits one forecast model per instrument in
parallel.  Every operator is a ``DataFrame -> DataFrame`` function; the
``plans`` package wires them into jobs that read a folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

"""folioflow: portfolio advice as Spark DataFrame jobs.

From tables of client risk profiles, held lots, per-client recommendations,
per-ticker forecasts and sentiment, price histories, daily feed bars and a
live tick log, folioflow values portfolios, matches recommendations to each
client's risk class, labels held lots Hold or Sell, splits new cash over the
recommended buys and projects the result over one, three or six months.
Every operator takes and returns DataFrames and serves all clients and all
requests in one plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

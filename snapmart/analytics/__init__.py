"""Price, rank and market-wide analytics built on the models.

Window partitions are bounded by the number of days, both for per-coin windows over daily rows
and for global windows over one row per day. Operations that sort all coins within a day use
:mod:`snapmart.operators.ordered`.
"""

"""Batch portfolio rebalancing for brokerage accounts on Spark."""

__version__ = "0.1.0"

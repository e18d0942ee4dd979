"""Rebalancing plans: required trades, feasible orders and resulting positions for each account.

A plan has one line per ticker, so the row count per request is bounded by the number of listed
tickers. That is the only group this package collects or applies a window to directly.
"""

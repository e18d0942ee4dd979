"""Parse and validate landed broker API responses: balances, cash and order limits.

Field names such as ``pdno`` (ticker) and ``rt_cd`` (result code) come from the broker's API.
"""

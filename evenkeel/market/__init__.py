"""Market data shared by all accounts: the trading calendar and price quotes."""

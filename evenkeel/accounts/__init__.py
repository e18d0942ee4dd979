"""Brokerage account classification and execution policies."""

"""Generic DataFrame operators with no broker or portfolio logic.

All operators remain exact and parallel under heavy key skew.
"""

"""Scheduled jobs that execute plans: place orders, publish plans, send reports and write the trade log."""

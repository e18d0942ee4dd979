"""Data sources and sinks: landing zone input tables and the tables maintained by jobs."""

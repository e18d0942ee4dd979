"""Structured Streaming jobs that update tables as new files arrive.

Results must not depend on arrival order, batch size or restarts, so no job sets a watermark:
rows can arrive days late, and dropping one would make a table incorrect.
All sinks are idempotent, so replaying a micro-batch is safe.
"""

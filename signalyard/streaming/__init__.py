"""Structured Streaming jobs.

Loggers upload whenever they get a connection, so data can arrive weeks late and these jobs do not use
watermarks. Every micro-batch is applied idempotently, which together with checkpointing gives
exactly-once results across restarts.

Jobs that look up headers, channels or labels see a snapshot of those tables from when they were opened.
"""

"""Structured Streaming jobs: till-line ingest, running warehouse stock and
exception SLA alerts. Each keeps its progress in a checkpoint folder and
writes idempotently per micro-batch, so a stopped job resumes without
losing or duplicating rows."""

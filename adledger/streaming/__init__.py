"""Structured Streaming jobs that update warehouse tables as data arrives.

These jobs accept arbitrarily late data, so a watermark could never evict state. Instead, state is
stored in the tables themselves, where it benefits from partition pruning. Each micro-batch is an
idempotent merge, so it is safe to replay after a restart.
"""

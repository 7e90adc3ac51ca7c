"""End-to-end jobs that read sources, apply operators, and write tables and logs.

Every job is idempotent: it can be rerun after a failure at any step without losing or duplicating
rows. Results never depend on the system clock; the caller passes ``as_of``.
"""

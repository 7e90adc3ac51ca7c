"""A Spark warehouse for advertising spend and CRM leads.

Raw records from ad platforms are archived, validated and merged idempotently into a spend fact
table. CRM leads are resolved to persons and attributed to campaigns and offices. Reports compare
spend with leads.
"""

__version__ = "0.1.0"

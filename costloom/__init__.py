"""Cloud cost allocation on Spark: chargeback, bill history, fleet audits and spend analytics."""

__version__ = "0.1.0"

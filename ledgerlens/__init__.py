"""Ledger analytics on Spark.

Normalises bank statements of many layouts into one typed ledger, verifies
them (balance continuity, leading-digit fit, coverage, own-account
transfers), reports on cash flow, counterparties and supplier turnover, and
classifies transactions with keyword rules and MLlib.

Every operator is a function from DataFrames to DataFrames that handles all
companies and batches in one plan; nothing loops over companies on the
driver.
"""

__all__ = ["session"]

"""Structured Streaming jobs: ledger rows, invoice lines and landing files as they arrive."""

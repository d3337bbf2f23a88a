"""DataFrame -> DataFrame operators over ledger tables."""

"""DataFrame -> DataFrame operators of the budget ledger."""

"""DataFrame-to-DataFrame operators: joins, marts, checks, validation, ledger."""

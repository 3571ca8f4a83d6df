"""Storage I/O for input tables, downloaded files, reports, the ledger and the model store."""

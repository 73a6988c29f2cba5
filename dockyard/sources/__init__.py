"""Reading and writing tables and files: catalog tables, staged CSV lines, the bulk
load with its ledger and quarantine, and Parquet export and reload."""

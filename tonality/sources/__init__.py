"""Reading and writing tables: corpora, CSV files, weights tables, run logs, workspaces."""

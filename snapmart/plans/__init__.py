"""Jobs that update the stored models: full rebuilds, incremental merges and the end-to-end run."""

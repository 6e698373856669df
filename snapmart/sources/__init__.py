"""Data sources and sinks: input tables, the market feed, files, the chat model and the catalog."""

"""Ingest snapshots from the feed and from landing files into the append-only raw table."""

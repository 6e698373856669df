"""Datasets for the market dashboard. Sort order is exposed as a ``position`` column."""

"""Structured Streaming jobs that update tables incrementally as files arrive.

Snapshots can arrive weeks late and must not be dropped, so no job uses a watermark. Without
one, state that grows over time would never be evicted from the state store, so it is kept in
date-partitioned tables, where each micro-batch touches only its own dates. Every write is
idempotent, which turns Spark's at-least-once batch delivery into exactly-once results.
"""

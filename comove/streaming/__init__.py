"""Structured Streaming jobs that update tables incrementally as downloads land.

Corrections can arrive years late and must still be applied, so no job uses a watermark. Every step merges by
download time, never by arrival order. Batches are therefore idempotent and order-independent, which gives
exactly-once results when resuming from a checkpoint. All queries are stateless: history is stored in tables, and
each batch reads only the part that it affects.
"""

"""Structured Streaming versions of landing and of the fact and marts.

Each stream reads the landing log (or the page responses) as files arrive
and applies the same idempotent batch steps as the batch jobs in
``foreachBatch``, with progress kept in a checkpoint folder. Late and
corrected versions of any age are applied, so no watermark bounds the state.
"""

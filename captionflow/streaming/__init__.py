"""Structured Streaming jobs: continuous ingestion, listing dedupe and gold refresh.

Each reads landed files as a stream and does its work in ``foreachBatch``, writing every
output under the micro-batch id, so a batch replayed after a restart overwrites exactly what
it wrote before.  The checkpoint and the lake root belong together (one writer per lake).
"""

"""Structured Streaming jobs that keep warehouse tables current as lines, edits and uploads arrive.

Statements can arrive months late and must still be processed, so no job uses a watermark. Results are
independent of batching, arrival order, replayed batches and restarts.
"""

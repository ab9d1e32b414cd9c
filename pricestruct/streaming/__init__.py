"""Structured Streaming twins of the batch jobs.

Each stream counts ticks by an arrival-order lateness rule and emits a row
once nothing that could still arrive can change it, so the drained result
equals the batch job over the counted ticks.
"""

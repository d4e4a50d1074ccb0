"""Structured Streaming jobs that incrementally update stored tables.

These jobs must accept arbitrarily late events, so a watermark could never evict their state. They
keep state in tables instead of the state store, which lets a batch pre-aggregate hot keys before
the shuffle and lets other jobs read the state.
"""

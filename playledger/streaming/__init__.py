"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Rows can arrive a year late and a session can be redelivered at any time, so no job sets a
watermark. Late data is never dropped, and results don't depend on batching or arrival order.
"""

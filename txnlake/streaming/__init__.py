"""Structured Streaming jobs over the transaction message bus.

Messages are parsed and validated as they arrive, de-duplicated with state that
expires with an event-time watermark, cleaned into Silver rows, aggregated in
tumbling, sliding and session windows, keyed into the star and scored.
"""

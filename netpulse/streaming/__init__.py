"""Structured Streaming jobs. Each runs a query to completion over the data available
(``availableNow``) or keeps running with a processing-time trigger, with its progress in a
checkpoint folder so that a stop and restart neither loses nor repeats output."""

"""Structured Streaming jobs. Each starts a query that incrementally updates tables in an output folder.

Jobs accept a streaming DataFrame from any replayable source. By default, a query processes the available data
and stops; with a ``trigger_interval`` such as "1 minute", it keeps running. Restarting on the same folder resumes
from the checkpoint. No job uses an event-time watermark, because data can arrive months late and must not be dropped.
"""

"""Structured Streaming jobs that update warehouse tables as pages, lines, events and logs arrive.

Each ``start_*`` function takes a streaming DataFrame (see ``sources.inputs.stream_input``) and returns
the running query. Checkpoints are stored in the warehouse, so a restarted query resumes where it stopped.
No job uses an event-time watermark, so late data is never dropped.
"""

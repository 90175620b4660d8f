"""Structured Streaming jobs that update the outputs incrementally as data arrives.

No job uses a watermark, because late notifications are what is being measured. Each `start_`
function returns the running query. With a `trigger_interval`, such as "10 minutes", it runs until stopped;
otherwise it processes the available data and stops. Restarting from the same checkpoint resumes exactly
where it left off. Each output is tied to its checkpoint: to start from scratch, use new paths for both.
"""

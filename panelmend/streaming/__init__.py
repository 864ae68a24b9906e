"""Streaming jobs that incrementally update persisted tables as part files arrive.

Like a batch job, each takes a session and a data directory. It returns its table once all available
input is processed. Rows may arrive months late, so no job sets a watermark. Results are independent
of arrival order and micro-batch boundaries, and a stopped job resumes from its output directory.
"""

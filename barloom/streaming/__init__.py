"""Structured Streaming jobs that incrementally update tables as files arrive in the input tables.

Late data is always accepted, so there is no watermark, and state is kept in tables rather than in the state
store. Each write is named after its micro-batch, which makes replays idempotent. Rerunning a job with the
same ``output`` resumes it from where it stopped. All jobs accept the trigger options
``files_per_batch`` and ``interval`` of :func:`barloom.streaming.runner.process_stream`.
"""

"""Structured Streaming versions of the jobs.

Each function starts a query and returns it. Checkpoints are stored in the job's folder, so calling the function
again with that folder resumes where the last query stopped. Extra keyword arguments are passed to
``DataStreamWriter.trigger``, for example ``availableNow=True`` or ``processingTime="1 minute"``.
"""

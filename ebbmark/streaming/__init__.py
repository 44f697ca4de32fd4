"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

The jobs use no watermarks, because revisions must be processed however late they arrive. Results are
independent of batch boundaries and arrival order, and all writes are idempotent, so a job resumes
from its checkpoint without losing or duplicating data.
"""

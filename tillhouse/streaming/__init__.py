"""Structured Streaming jobs that update tables incrementally as files arrive.

The jobs use no watermarks, because late-arriving data must never be dropped. Each job can restart
from its checkpoint without losing or duplicating input.
"""

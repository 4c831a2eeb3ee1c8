"""Structured Streaming jobs that incrementally update tables as files arrive.

Late data is never dropped, so no job uses a watermark. State that would grow without bound is kept
in warehouse tables instead of Spark's state store, and each micro-batch reads only the state it needs.
"""

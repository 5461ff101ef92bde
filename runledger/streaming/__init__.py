"""Structured Streaming jobs that incrementally update result tables as files arrive.

No job uses a watermark: late rows are never dropped, so results do not depend on arrival order or
micro-batch boundaries. Each job processes the available data and stops. When restarted with the
same output folder, it resumes from its checkpoint.
"""

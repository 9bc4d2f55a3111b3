"""Streaming jobs that update tables from new source files between scheduled refreshes.

No stream uses a watermark, so late data is never dropped. Each job processes the available files
and then exits. Rerunning it with the same output folder resumes from its checkpoint.
"""

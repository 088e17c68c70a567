"""Structured Streaming jobs over landing folders.

Each job stores its checkpoint inside its output folder. When restarted with the same folders, it
resumes from that checkpoint with exactly-once semantics. If a hidden file that Spark would skip
lands at any time, the job stops with an error that names the file.
"""

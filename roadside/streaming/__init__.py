"""Structured Streaming jobs over landed CSV rows.

Every job reads the landing folder as a file stream (rows arrive as files
land), parses rows with the batch rules, and keeps its progress in a
checkpoint folder so a restarted job resumes without loss or duplication.
Jobs run with an available-now trigger by default: they process what has
landed and stop; scheduled again they continue from the checkpoint.
"""

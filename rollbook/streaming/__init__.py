"""Structured Streaming jobs that incrementally update stored tables.

Each job processes all available data, stops, and returns its table. Its ``store`` directory holds
the streaming checkpoint and the tables, so the next run with that directory resumes where the last
one ended. Rows can arrive months late and must still be counted, so no job uses a watermark.
"""

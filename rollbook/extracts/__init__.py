"""Row-level extracts of intermediate report steps, for tracing a metric back to its source rows.

Extracts use the same definitions as the reports and take the same arguments as any other job.
"""

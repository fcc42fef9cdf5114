"""casewatch: reminder tracking for long-running case periods on Spark.

The package turns a mixed JSON event log into one current row per case period,
computes when each period is next due for a reminder from a replaceable policy
table, and selects, records and publishes the reminders that are due.  Every
operator is a DataFrame-to-DataFrame function, so the same logic runs on
historical tables and on Structured Streaming micro-batches.
"""

__all__ = ["session", "schemas"]

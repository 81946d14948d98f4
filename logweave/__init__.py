"""logweave: synthetic access logs, word counts, word-list domains and key/value text
output, written as Spark DataFrame jobs."""

__version__ = "0.1.0"

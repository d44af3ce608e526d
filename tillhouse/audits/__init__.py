"""Data quality checks for the source extracts, change feeds, refreshed tables and run history.

Each check is a DataFrame transformation, paired with a job that runs it on an input directory.
"""

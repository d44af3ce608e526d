"""Reports and extracts for warehouse users.

Each report is a DataFrame transformation that can be applied to stored warehouse tables, paired with a job
that runs it directly on an input directory.
"""

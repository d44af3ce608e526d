"""Input readers and Parquet storage for warehouse tables."""

"""Data sources: Parquet tables, text file directories, topics and a relational database."""

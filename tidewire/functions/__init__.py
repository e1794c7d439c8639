"""Column expressions: built-in Spark functions composed for the news and movie data."""

"""In-game win probabilities for ice hockey, from raw shot files to dashboard tables, on Spark."""

__version__ = "0.1.0"

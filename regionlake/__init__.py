"""Regional health, mobility, search, news and policy warehouse on Spark."""

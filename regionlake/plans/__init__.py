"""Jobs: staging, warehouse, analyses, profiling, quality checks, incremental loads and models."""

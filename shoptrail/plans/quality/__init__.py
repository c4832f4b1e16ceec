"""Data quality checks and profiling for raw documents, the collection and the datasets."""

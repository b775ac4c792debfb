"""I/O for Parquet inputs, numbered text lines, result files and versioned tables."""

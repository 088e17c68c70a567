"""I/O for Parquet tables, raw deliveries, scratch tables and versioned stores."""

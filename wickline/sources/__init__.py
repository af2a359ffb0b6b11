"""I/O for Parquet tables, the message queue and streaming replay of stored rows."""

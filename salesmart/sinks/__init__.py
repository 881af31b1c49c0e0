"""Writers: create-once report tables, partitioned and incremental fact loads, merges."""

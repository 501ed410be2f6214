"""Event table readers and storage for shards, incremental tables, snapshots and run history."""

"""Reading and writing tables, snapshots and message topics."""

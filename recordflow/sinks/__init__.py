"""Writers: replay-safe Parquet partitions, snapshots, the two-table commit, JDBC append."""

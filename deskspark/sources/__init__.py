"""Table schemas, checked loading, snapshots and exports."""

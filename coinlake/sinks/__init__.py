"""Writers: dated snapshots, versioned table overwrites, appends and exports."""

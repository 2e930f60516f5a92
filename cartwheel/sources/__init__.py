"""Table sources and sinks: raw tables, CSV, versioned snapshots, state tables."""

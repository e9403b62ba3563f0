"""Sources and sinks: file listings, CSV datasets, change batches and lake tables."""

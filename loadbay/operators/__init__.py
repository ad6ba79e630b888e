"""DataFrame-to-DataFrame operators: validation gates, drift, merge and watermarks."""

"""DataFrame -> DataFrame operators: frames, routing, dedupe, dead letters, reports, contracts."""

"""Dashboard reports: current rankings and historical trends."""

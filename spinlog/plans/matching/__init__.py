"""Match videos to catalog recordings and their ISRC codes."""

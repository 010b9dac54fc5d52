"""Models that are fitted to the readings. All of them are deterministic."""

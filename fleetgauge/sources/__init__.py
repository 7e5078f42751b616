"""Reading inputs, landing payloads, and publishing tables."""

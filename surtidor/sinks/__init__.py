"""Declared table specs, shared storage locations, versioned state and atomic publication."""

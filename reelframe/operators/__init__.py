"""Generic DataFrame operators; each is lazy and returns a new DataFrame."""

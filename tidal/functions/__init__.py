"""Column functions, payload codecs and user-defined functions."""

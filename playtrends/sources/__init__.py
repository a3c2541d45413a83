"""Input tables, stored tables, file exports and caller-supplied SQL."""

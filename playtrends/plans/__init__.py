"""End-to-end query plans composed from the operators. Plans do not write to tables."""

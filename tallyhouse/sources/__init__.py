"""Table schemas and readers for the two source order systems."""

"""Entity resolution for customers and products that have different keys in the two order systems."""

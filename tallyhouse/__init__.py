"""A PySpark sales warehouse that builds a star schema, reports and analytics from two order systems."""

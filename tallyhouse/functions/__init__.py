"""Column expressions composed entirely of built-in Spark functions, so they run in the JVM."""

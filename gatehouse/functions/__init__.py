"""Column expressions for sale fields. All use built-in Spark functions and run in the JVM."""

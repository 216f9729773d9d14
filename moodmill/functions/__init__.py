"""Column expressions: pure row-level functions that Spark evaluates in the JVM."""

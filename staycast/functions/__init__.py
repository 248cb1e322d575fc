"""Column expressions: row-level logic that Spark evaluates in the JVM."""

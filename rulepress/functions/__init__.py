"""Column functions built from native Spark expressions, so they all run in the JVM."""

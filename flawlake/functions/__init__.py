"""Column expressions. They use built-in Spark functions only, so they run inside the JVM."""

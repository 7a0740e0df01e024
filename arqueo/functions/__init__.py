"""Column expressions that parse, repair and format single values inside the JVM."""

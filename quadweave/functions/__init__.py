"""Column expressions for terms, names, typed values and statement syntax. All run in the JVM."""

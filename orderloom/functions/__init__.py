"""Column expressions for parsing, exact arithmetic and display formatting. All of them run in the JVM."""

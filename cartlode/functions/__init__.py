"""Column expressions: parsing, formatting, thresholds and dates. All run inside the JVM."""

"""Column expressions for type conversions, race times, addresses and JSON validation. All run in the JVM."""

"""Column expressions: money, dates and memo text, all JVM-side built-ins."""

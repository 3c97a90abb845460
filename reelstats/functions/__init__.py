"""Column expressions shared by every operator (all JVM-side, no Python UDFs)."""

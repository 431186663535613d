"""Column-level building blocks: strict JSON reading, Java-regex splitting, globbing and
text-to-type conversion. All return JVM-side Column expressions (no Python per row)."""

"""Column expressions for text, keys, timestamps and monetary amounts. All of them run inside the JVM."""

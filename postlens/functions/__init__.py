"""Column expressions over post text and post fields. All of them run inside the JVM."""

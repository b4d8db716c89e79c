"""Column expressions. All of them run inside the JVM and none needs a shuffle."""

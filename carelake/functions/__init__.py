"""Column expressions shared by all jobs. Everything here stays JVM-side."""

"""Column expressions shared by all jobs. Everything here runs inside the JVM."""

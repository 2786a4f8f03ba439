"""Column expressions shared by all jobs. All of them run natively in the JVM."""

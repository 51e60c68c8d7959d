"""Column expressions shared by the jobs; all but header cleaning run inside the JVM."""

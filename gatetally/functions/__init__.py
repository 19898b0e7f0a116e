"""Column expressions. They run inside the JVM and do not depend on the session's time zone."""

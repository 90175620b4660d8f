"""Column expressions for the notification form's string fields. All run inside the JVM."""

"""Jobs that read from and write to storage. Each validates before writing and is safe to rerun."""

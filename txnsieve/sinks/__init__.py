"""Output tables for jobs. All writes are atomic."""

"""Output sinks. All writes are idempotent, so retries do not create duplicates."""

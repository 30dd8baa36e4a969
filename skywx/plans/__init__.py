"""Layer storage, incremental runs with durable progress, and the hourly bronze-to-gold run."""

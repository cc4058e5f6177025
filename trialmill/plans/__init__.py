"""Batch jobs. Each reads named inputs, publishes tables or folders, and is safe to rerun after an interruption."""

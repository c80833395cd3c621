"""Multi-step jobs that load and maintain a store. Each job is safe to rerun after any failure."""

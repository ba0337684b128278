"""Per-group numerical kernels that run within a single task and have no MLlib equivalent."""

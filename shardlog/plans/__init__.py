"""End-to-end table jobs, from input to stored results. All jobs are idempotent."""

"""End-to-end batch jobs that read, transform and write; each is safe to rerun."""

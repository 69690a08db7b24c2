"""End-to-end batch jobs: each reads its input paths and publishes one output version."""

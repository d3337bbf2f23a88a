"""Multi-step jobs that read, transform and write whole layers."""

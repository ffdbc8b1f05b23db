"""End-to-end batch jobs that read input files, apply operators and publish the results to storage."""

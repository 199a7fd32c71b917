"""End-to-end tests for job outputs, input validation and restart recovery."""

"""Batch jobs that modify a lake: staging, publishing, registration and maintenance."""

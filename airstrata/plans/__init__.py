"""Batch jobs that compose operators to move data between layers."""

"""Batch jobs. Each takes storage locations, reads its input and writes its output."""

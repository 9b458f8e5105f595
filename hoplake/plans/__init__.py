"""Batch jobs that build and maintain the lake layers. Each job takes its paths as arguments."""

"""Restartable batch jobs that run operators and write their results to tables."""

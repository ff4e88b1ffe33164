"""Batch jobs that modify the warehouse: staging, merging, repairs and exports."""

"""Batch jobs that apply operators to warehouse tables. Each job is safe to rerun."""

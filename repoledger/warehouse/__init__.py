"""Warehouse tables for events, commits and daily counts, and the batch jobs that maintain them."""

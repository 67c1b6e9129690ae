"""Readers and writers for archives, feed pages, webhooks, stored events and SQL databases."""

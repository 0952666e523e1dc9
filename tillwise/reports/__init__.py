"""Read-only reports on the landed history, traffic and models, returned as tables."""

"""Column expressions for player names, timestamps, arithmetic and table cells."""

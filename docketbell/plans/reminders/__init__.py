"""Select hearing reminder recipients and report coverage gaps in the daily list."""

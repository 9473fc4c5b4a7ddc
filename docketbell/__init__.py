"""Spark jobs for court scheduling data and the text reminders that are sent from it."""

"""Change data capture (CDC) for the calendar: detect changes, apply them and propagate them to reminders."""

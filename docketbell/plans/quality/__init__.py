"""Clean and audit manually entered data. These jobs do not affect the daily list, which shows values as stored."""

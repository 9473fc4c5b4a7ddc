"""Individual steps of the daily list and load pipelines, runnable alone to trace where rows are added or dropped."""

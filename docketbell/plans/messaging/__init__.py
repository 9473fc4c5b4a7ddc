"""Prepare messages for the SMS gateway and analyze its event log. This package does not send messages."""

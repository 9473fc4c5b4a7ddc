"""Load rows into the stored tables while enforcing the court database's constraints."""

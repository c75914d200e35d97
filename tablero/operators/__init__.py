"""Reusable DataFrame-to-DataFrame operators shared by the program jobs."""

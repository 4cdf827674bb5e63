"""Readers of the stored tables and chat exports, and the writers of results."""

"""The concrete jobs and reports over the player tables."""

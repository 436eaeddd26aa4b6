"""Models that are fitted to the logs of all wells and then applied to every sample."""

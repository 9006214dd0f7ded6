"""Ready-to-run jobs: each takes a session and a folder of stored tables."""

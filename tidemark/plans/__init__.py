"""Ready-made jobs: each takes a session and a folder of landing tables and
returns the job's result as a DataFrame (nothing is collected)."""

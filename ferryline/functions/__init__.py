"""Column expressions shared by the jobs: time handling, message stamping and payload decoding."""

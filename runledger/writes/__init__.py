"""Jobs that apply inserts, updates and deletes. They write new outputs and never modify inputs."""

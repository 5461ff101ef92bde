"""Deployment analytics: evaluation scores, serving history and baseline chains."""

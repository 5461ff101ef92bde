"""Artifacts, datasets and the lineage that links them to models."""

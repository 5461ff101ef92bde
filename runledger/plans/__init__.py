"""Reusable registry transformations shared by many queries."""

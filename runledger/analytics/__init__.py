"""Views and analyses beyond the standard reports, organized by subject area."""

"""The ten standard reports, and the suite that exports them all."""

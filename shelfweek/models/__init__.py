"""Models trained on the source feeds and the stored fact table."""

"""Sales and inventory reports built from the stored fact table."""

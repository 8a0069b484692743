"""Jobs that merge corrected deliveries into the stored fact table and the channel report."""

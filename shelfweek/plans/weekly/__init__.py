"""Jobs that build the weekly fact table and load it into the warehouse."""

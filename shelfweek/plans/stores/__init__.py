"""Jobs that find stores without an ID and register the new ones."""

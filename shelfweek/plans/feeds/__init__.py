"""Jobs that parse the raw feeds and join them to each other and to the dimensions."""

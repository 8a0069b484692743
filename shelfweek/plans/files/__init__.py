"""Jobs that extract archives and workbooks from the landing zone."""

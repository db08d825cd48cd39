"""Reading and writing the lake: source tables, page files, partitioned tables, the paged API."""

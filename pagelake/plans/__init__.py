"""Jobs (write the lake) and reports (return DataFrames), each reading tables by path."""

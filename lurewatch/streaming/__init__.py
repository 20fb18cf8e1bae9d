"""Jobs that incrementally update a table from a stream or from individually submitted batches."""

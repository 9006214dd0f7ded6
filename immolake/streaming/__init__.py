"""The cleaning, ingest and load flows as file streams over landed raw batches."""

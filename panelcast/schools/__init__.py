"""Build an education index per city and year from batches of school test results."""

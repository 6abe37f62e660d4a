"""DataFrame transforms and batch jobs over messages and archives."""

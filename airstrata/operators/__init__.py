"""DataFrame transformations. None of them reads from or writes to a storage layer."""

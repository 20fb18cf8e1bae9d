"""DataFrame transformations that take no paths and compose with `DataFrame.transform`."""

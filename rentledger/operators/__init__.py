"""DataFrame transformations: business rules and their shared helpers."""

"""Planning steps implemented as DataFrame transformations."""

"""DataFrame transformations for any keyed table. They do not publish their results."""

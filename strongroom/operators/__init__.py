"""DataFrame transformations and the load patterns built on them."""

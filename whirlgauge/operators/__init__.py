"""DataFrame transformations: ordering, framing, scaling, scoring and the reports built on them."""

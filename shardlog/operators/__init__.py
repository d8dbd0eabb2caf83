"""DataFrame transformations. Row-wise operators pass through unused columns and support streaming."""

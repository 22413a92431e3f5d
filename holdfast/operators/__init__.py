"""DataFrame transformations. They do not depend on storage paths or overwrite tables."""

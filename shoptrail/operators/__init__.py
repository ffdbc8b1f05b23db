"""DataFrame transformations. They are lazy unless documented as iterative."""

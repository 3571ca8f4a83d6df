"""DataFrame-to-DataFrame transformations. They perform no I/O, so they can be composed freely."""

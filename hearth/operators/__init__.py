"""DataFrame -> DataFrame operators. They do no I/O, so the same code serves batch and streams."""

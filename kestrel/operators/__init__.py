"""DataFrame -> DataFrame transforms; the same code serves batch and streaming inputs."""

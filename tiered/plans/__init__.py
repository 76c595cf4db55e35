"""Jobs: the layer builds and the reports, each a function of the session and its inputs."""

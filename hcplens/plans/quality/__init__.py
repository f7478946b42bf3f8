"""Control totals and audits of the inputs."""

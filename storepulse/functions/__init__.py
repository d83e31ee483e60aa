"""Column expressions: the scalar building blocks shared by all jobs."""

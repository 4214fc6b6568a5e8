"""Column-expression helpers shared by the jobs."""

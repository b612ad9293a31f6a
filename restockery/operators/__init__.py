"""DataFrame building blocks shared by the plans, reports and jobs."""

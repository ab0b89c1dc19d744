"""DataFrame-to-DataFrame steps that the jobs in leadflow.plans compose."""

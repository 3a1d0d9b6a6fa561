"""Input readers and atomic writers that prevent partial output from interrupted jobs."""

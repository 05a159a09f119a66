"""The pipeline's jobs as DataFrame plans: ingest, reports, daily publishing
and the small table programs around them."""

"""DataFrame-to-DataFrame building blocks of the lending jobs."""

"""DataFrame-to-DataFrame building blocks of the cash-demand jobs."""

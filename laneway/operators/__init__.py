"""DataFrame-to-DataFrame building blocks; none of them collects table rows to the driver."""

"""DataFrame -> DataFrame building blocks and reports."""

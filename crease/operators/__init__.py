"""DataFrame-to-DataFrame operators over the deliveries table and its derivatives."""

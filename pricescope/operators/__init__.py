"""DataFrame-to-DataFrame operators for pricing and demand analytics."""

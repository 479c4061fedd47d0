"""DataFrame-to-DataFrame operators over the typed invoice-line tables."""

"""DataFrame-to-DataFrame operators over the desk tables, one module per area."""

"""The analytical jobs. Each module groups the reports over one family of tables."""

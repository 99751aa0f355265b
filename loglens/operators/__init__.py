"""DataFrame-to-DataFrame analyses of request records."""

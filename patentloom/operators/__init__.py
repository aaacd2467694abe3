"""DataFrame-in, DataFrame-out operators over worklists, fetch attempts and stored rows."""

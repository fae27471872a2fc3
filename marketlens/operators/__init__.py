"""DataFrame operators and the queries built from them, grouped by business area."""

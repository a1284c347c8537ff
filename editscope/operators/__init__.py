"""DataFrame-to-DataFrame operators: rules, reports, timeline, ingest, points, ordering."""

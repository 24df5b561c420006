"""DataFrame-to-DataFrame operators: rule routing, profiles, multisets, joins, gates, injection."""

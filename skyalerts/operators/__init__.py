"""DataFrame operators: routing, family parsers, gold roll-ups, reports, analytics."""

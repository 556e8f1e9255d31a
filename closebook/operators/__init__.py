"""Relational building blocks shared by the reports: skew-safe joins, keyed
aggregations, ragged unions, snapshot calendars and distributed numbering."""

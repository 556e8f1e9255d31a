"""Column builders: business rules, dates, identifiers, money and text."""

"""DataFrame-to-DataFrame operators: business rules, relational helpers and checks."""

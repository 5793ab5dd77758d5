"""Sinks: catalog tables, published datasets, clustered fact layouts, keyed
current-state tables and relational databases over JDBC."""

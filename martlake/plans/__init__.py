"""Star-schema builds and the reports answered over them."""

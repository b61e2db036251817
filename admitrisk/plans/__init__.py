"""End-to-end study jobs composed from the operators."""

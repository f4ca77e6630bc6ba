"""Column helpers and policy constants shared by all operators."""

"""DataFrame transformations for the cost calculation, plus general-purpose operators."""

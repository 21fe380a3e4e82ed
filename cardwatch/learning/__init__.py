"""Machine learning models that complement the rules or are benchmarked against them."""

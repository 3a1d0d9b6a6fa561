"""Core computations, implemented as DataFrame transformations."""

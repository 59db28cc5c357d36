"""DataFrame → DataFrame operators: the fact, reports, integrity checks, synthesis and models."""

"""Column-level helpers: exact money arithmetic and ratios."""

from marginlens.functions.money import dec, ratio

__all__ = ["dec", "ratio"]

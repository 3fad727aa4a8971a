"""Approximate queries over bounded-size sketches, and confidence intervals for reported means."""

"""SQL expressions that convert log-odds (margins) to probabilities and losses."""

from __future__ import annotations

# Clip probabilities this far from 0 and 1 to keep the log loss finite.
PROBABILITY_FLOOR = 1e-15


def sigmoid(margin: str) -> str:
    """Convert the log-odds `margin` to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"


def log_loss(margin: str, positive_count: str, negative_count: str) -> str:
    """Return the total log loss (natural log) of the positive and negative examples at one margin."""
    epsilon = f"{PROBABILITY_FLOOR}D"
    probability = f"least(greatest({sigmoid(margin)}, {epsilon}), 1D - {epsilon})"
    return f"(-{positive_count} * ln({probability}) - {negative_count} * ln(1D - {probability}))"

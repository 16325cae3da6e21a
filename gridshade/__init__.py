"""Estimate solar plant energy losses from grid curtailment using Spark."""

from gridshade.clock import RunClock
from gridshade.settings import Settings

__all__ = ["RunClock", "Settings"]

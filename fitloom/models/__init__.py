"""Training and scoring. Every fitted model is small and has a ``transform`` method."""

"""Query plan helpers that balance work across a cluster: lookups, global ordering and checkpoints."""

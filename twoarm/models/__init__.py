"""Models fitted to experiment data. Each iteration is one Spark pass that returns small sums."""

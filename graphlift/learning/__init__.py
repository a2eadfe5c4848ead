"""Graph-based models for class prediction, link prediction and duplicate detection."""

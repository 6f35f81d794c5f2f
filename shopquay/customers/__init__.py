"""Customer analytics: segmentation, age groups, change data capture and duplicate detection."""

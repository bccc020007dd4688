"""DataFrame operators: cleaning, segmentation, features, reports, splits and models."""

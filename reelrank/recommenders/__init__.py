"""Models that turn training ratings into ranked lists of unseen movies."""

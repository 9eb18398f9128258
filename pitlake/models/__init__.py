"""Ratings, predictions and other models fitted to the race results."""

"""Nearest-neighbour joins over rows with missing values and over unit vectors of encoded text."""

"""Grocery receipt analytics: spending, shelf prices and buying habits."""

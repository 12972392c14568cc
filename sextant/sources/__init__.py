"""Loaders that type landed lines and set aside the lines that fail, with a reason."""

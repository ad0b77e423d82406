"""Reading and writing the school's tables."""

"""Column functions: text cleaning and extraction, dates, money display."""

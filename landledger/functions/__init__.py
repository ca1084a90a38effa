"""Column expressions: numbers, land classes, periods and text."""

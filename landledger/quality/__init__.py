"""Data quality reports on incoming data, and the quality gate that controls publishing."""

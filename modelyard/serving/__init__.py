"""Model serving for JSON requests and responses stored in DataFrame columns, and for uploaded CSV files."""

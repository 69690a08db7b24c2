"""File formats, stored tables and job output directories."""

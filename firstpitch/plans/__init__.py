"""End-to-end jobs over a folder of landed tables, one function per report."""

"""Convert free text to term tables and vectors."""

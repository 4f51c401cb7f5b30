"""Generic `DataFrame -> DataFrame` operators, independent of the record schemas."""

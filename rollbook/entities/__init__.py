"""The seven roster entities, each built from the source extract by one function."""

"""DataFrame -> DataFrame transformations: silver decoding, spatial joins, gold tables, analytics."""

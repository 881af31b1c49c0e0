"""Readers for the sales star and for the tables it can be built from."""

from salesmart.sources.star import (
    CUSTOMER,
    DATE,
    FACT,
    PRODUCT,
    SCHEMAS,
    STAR_TABLES,
    Star,
    StarSchemaError,
    load_star,
    read_table,
    star_from_frames,
    star_row_counts,
)

__all__ = [
    "CUSTOMER", "DATE", "FACT", "PRODUCT", "SCHEMAS", "STAR_TABLES", "Star", "StarSchemaError",
    "load_star", "read_table", "star_from_frames", "star_row_counts",
]

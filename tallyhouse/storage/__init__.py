"""Storage layer: CSV zones, versioned Parquet tables, warehouses and shared scratch space."""

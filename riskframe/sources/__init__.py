"""Data I/O: schema definitions, tables, incoming files and temporary storage."""

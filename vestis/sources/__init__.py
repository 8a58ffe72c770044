"""Input schemas, readers, ingest jobs and writers."""

from vestis.sources.readers import (
    MissingColumnError, Tables, audience_customers, conform, customer_lines,
    read_audience, read_catalog, read_contacts, read_labels, read_purchase_lines,
    read_table, table_path,
)
from vestis.sources.writers import read_back, write_table

__all__ = [
    "MissingColumnError", "Tables", "audience_customers", "conform", "customer_lines",
    "read_audience", "read_catalog", "read_contacts", "read_labels", "read_purchase_lines",
    "read_table", "table_path", "read_back", "write_table",
]

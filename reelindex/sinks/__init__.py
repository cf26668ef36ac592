"""Writers for plain tables, keyed tables, bulk-load files and the bulk endpoint."""

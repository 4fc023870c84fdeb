"""Writers: catalog tables, JDBC targets, cell stores, search documents and stream state."""
